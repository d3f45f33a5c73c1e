"""Table schemas, and the headers and labels used in imported and exported files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_REVIEWS = schema(
    ingest_seq=LONG,
    review_id=STRING,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    content=STRING,
    score=INT,
    reviewed_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)
RAW_REVIEWS_EXTENDED = StructType(
    [*RAW_REVIEWS, *schema(thumbs_up=INT, app_version=STRING)]
)
LANDED_LINES = schema(file_name=STRING, raw_line=STRING)
FILES = schema(file_name=STRING, body=STRING)
EXPORT = schema(
    app_name=STRING,
    rating=INT,
    review_date=DATE,
    review_text=STRING,
    review_id=STRING,
    source=STRING,
)
SCORED_EXPORT = StructType(
    [*EXPORT, *schema(sentiment_score=DOUBLE, sentiment_label=STRING)]
)
SCORED_REVIEWS = StructType([*schema(row_id=LONG), *SCORED_EXPORT])
BANKS = schema(
    id=LONG,
    name=STRING,
    country=STRING,
    website=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
STORED_REVIEWS = schema(
    id=LONG,
    bank_id=LONG,
    review_id=STRING,
    review_text=STRING,
    rating=DOUBLE,
    sentiment_score=DOUBLE,
    sentiment_label=STRING,
    source=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
STORE_APPS = schema(app_id=STRING, app_name=STRING)
POLARITY_LEXICON = schema(term=STRING, polarity=DOUBLE)
WORD_LEMMAS = schema(surface=STRING, lemma=STRING)
STOP_WORDS = schema(word=STRING)

TABLES = {
    "raw_reviews": RAW_REVIEWS_EXTENDED,
    "landed_lines": LANDED_LINES,
    "export_files": FILES,
    "scored_files": FILES,
    "scored_reviews": SCORED_REVIEWS,
    "stored_reviews": STORED_REVIEWS,
    "banks": BANKS,
    "store_apps": STORE_APPS,
    "polarity_lexicon": POLARITY_LEXICON,
    "word_lemmas": WORD_LEMMAS,
    "stop_words": STOP_WORDS,
}

# Header of an exported CSV file, in column order.
APP_HEADER = "Bank/App Name"
RATING_HEADER = "Rating"
DATE_HEADER = "Date"
TEXT_HEADER = "Review Text"
ID_HEADER = "Review ID"
SOURCE_HEADER = "Source"
EXPORT_HEADERS = {
    "app_name": APP_HEADER,
    "rating": RATING_HEADER,
    "review_date": DATE_HEADER,
    "review_text": TEXT_HEADER,
    "review_id": ID_HEADER,
    "source": SOURCE_HEADER,
}

# The two sentiment labels.
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
