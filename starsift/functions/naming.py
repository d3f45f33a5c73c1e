"""Build and parse file and folder names that contain app names and run timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.casts import iso_time
from starsift.functions.times import format_run_timestamp

# An export is named {slug}_reviews_{YYYYMMDD_HHMMSS}.csv; its scored copy ends in _cleaned.csv.
EXPORT_INFIX = "_reviews_"
CSV_SUFFIX = ".csv"
SCORED_SUFFIX = "_cleaned.csv"
THEMED_SUFFIX = "_themed.csv"

# In-progress files have a temporary suffix. Large files roll over to NAME.part-000001 and so on.
TEMP_SUFFIX = ".draft"
PART_SUFFIX_PATTERN = r"\.part-\d{6,}$"

_EXPORT_NAME_PATTERN = rf"(?s)\A(.+){EXPORT_INFIX}(\d{{8}}_\d{{6}})\.csv\z"
_INVALID_CHARS_PATTERN = r"[/\x00]"
# File systems allow 255 bytes; the remainder is reserved for the part suffix.
_MAX_NAME_BYTES = 240


def slug(app_name: Column | str) -> Column:
    """Replace each non-alphanumeric character with "_". Different apps may share a slug."""
    return F.regexp_replace(app_name, r"[^\p{L}\p{N}]", "_")


def export_stem(app_slug: Column, run_at: Column | str) -> Column:
    """Build an export's file name without the extension."""
    return F.concat(app_slug, F.lit(EXPORT_INFIX), format_run_timestamp(run_at))


def export_slug(file_name: Column | str) -> Column:
    """Extract the slug from an export's file name; empty if the name does not match the pattern."""
    return F.regexp_extract(file_name, _EXPORT_NAME_PATTERN, 1)


def export_time(file_name: Column | str) -> Column:
    """Parse the run timestamp from an export's file name; null if it is missing or invalid."""
    timestamp_str = F.regexp_extract(file_name, _EXPORT_NAME_PATTERN, 2)
    return iso_time(
        F.regexp_replace(
            timestamp_str, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
        )
    )


def app_from_file_name(file_name: Column | str) -> Column:
    """Derive a fallback app name from the file name, for files with no app column."""
    return F.substring_index(file_name, EXPORT_INFIX, 1)


def replace_extension(file_name: Column | str, suffix: str) -> Column:
    """Replace a file name's .csv extension with ``suffix``."""
    return F.concat(F.regexp_replace(file_name, r"\.csv\z", ""), F.lit(suffix))


def name_digest(app_name: Column | str) -> Column:
    """Return a short hash that disambiguates names with the same slug."""
    return F.substring(F.md5(app_name), 1, 8)


def app_folder(app_name: Column | str) -> Column:
    """Convert an arbitrary app name to a partition value that is safe on any file system."""
    sanitized_name = F.substring(F.regexp_replace(app_name, "[^A-Za-z0-9]", "_"), 1, 60)
    return F.coalesce(
        F.concat(sanitized_name, F.lit("-"), name_digest(app_name)), F.lit("no-app")
    )


def is_valid_file_name(
    file_name: Column | str, max_bytes: int = _MAX_NAME_BYTES
) -> Column:
    """Check that the name fits in ``max_bytes`` and has no slash or NUL, to block path traversal."""
    return ~F.regexp_like(file_name, F.lit(_INVALID_CHARS_PATTERN)) & (
        F.octet_length(file_name) <= max_bytes
    )


def safe_file_name(file_name: str) -> Column:
    """Return the file name if it is valid, otherwise its hash followed by a sanitized suffix."""
    suffix = F.right(
        F.regexp_replace(file_name, _INVALID_CHARS_PATTERN, "_"), F.lit(50)
    )
    fallback_name = F.concat_ws("-", F.md5(file_name), suffix)
    return F.when(is_valid_file_name(file_name), F.col(file_name)).otherwise(
        fallback_name
    )


def part_name(file_name: Column, part_number: Column) -> Column:
    """Build a part file's name; part 0 keeps the original file name."""
    return F.when(
        part_number > 0, F.format_string("%s.part-%06d", file_name, part_number)
    ).otherwise(file_name)
