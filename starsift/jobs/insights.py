"""Insights job: drivers, pain points, recommendations, bias warnings and data for five charts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.filesystem import require_empty_folder
from starsift.operators import advice, bias, charts, keywords
from starsift.operators.polarity import Lexicon
from starsift.operators.summaries import best_app
from starsift.parallel import run_concurrently
from starsift.scratch import materialize, temporarily
from starsift.sinks.files import report_skipped, write_report
from starsift.sources import csv_files, exports

_REQUIRED_COLUMNS = (
    "app_name",
    "rating",
    "review_text",
    "sentiment_score",
    "sentiment_label",
)

# Sort columns for each output table.
_SORT_COLUMNS = {
    "report": ["section", "line_no"],
    "word_clouds": ["side", "keyword"],
    "sentiment_boxes": ["app_name"],
    "rating_bars": ["app_name", "rating"],
    "sentiment_trend": ["app_name", "rating"],
}

_RECOMMENDATION, _BIAS = "recommendation", "bias"
_SECTION_TITLES = {
    keywords.DRIVER: "What users praise",
    keywords.PAIN_POINT: "What users complain about",
    _RECOMMENDATION: "What to do",
    advice.BEST_APP: "Whom to learn from",
    _BIAS: "Why to be careful",
}


@dataclass(frozen=True)
class Insights:
    """The report (one row per finding, with a human-readable ``message``) and the chart tables."""

    report: DataFrame
    word_clouds: DataFrame
    sentiment_boxes: DataFrame
    rating_bars: DataFrame
    sentiment_trend: DataFrame

    def as_text(self) -> str:
        """Render the report as text. Collects only a few dozen rows, regardless of input size."""
        findings = sorted(self.report.select("section", "line_no", "message").collect())
        paragraphs = []
        for section, title in _SECTION_TITLES.items():
            lines = [
                f"{line_no:3}. {message}"
                for row_section, line_no, message in findings
                if row_section == section
            ]
            paragraphs.append("\n".join([title, *(lines or ["     Nothing found."])]))
        return "\n\n".join(paragraphs)


def write_insights_report(
    files: DataFrame, lexicon: Lexicon, output: str, negation: bool = False
) -> Insights:
    """Union the scored files by column name and write the insights tables and ``skipped`` as CSV.

    With ``negation``, a review that says "not good" counts toward pain points instead of drivers.
    """
    spark = files.sparkSession
    require_empty_folder(spark, output)
    exports.require_scored_exports(files)

    def write_table(name: str, table: DataFrame) -> DataFrame:
        return write_report(table, f"{output}/{name}", _SORT_COLUMNS[name])

    records = csv_files.spread_records(files, exports.parse_scored_exports)
    typed = exports.with_scored_columns(records)
    with temporarily(
        typed.select("file_name", "problem", "record_no", *_REQUIRED_COLUMNS)
    ) as materialized:
        scored = materialized.where(csv_files.is_record())
        top_keywords = keywords.top_keywords(scored, lexicon, negation=negation)
        insights, _ = run_concurrently(
            spark,
            lambda: derive_insights(scored, top_keywords, write_table),
            lambda: report_skipped(
                csv_files.skipped_files(materialized), f"{output}/skipped"
            ),
        )
    return insights


def derive_insights(
    scored: DataFrame,
    top_keywords: DataFrame,
    write_table: Callable[[str, DataFrame], DataFrame],
) -> Insights:
    """Derive and write the insights tables from scored reviews.

    ``scored`` should be materialized, since each output reads a few of its columns separately.
    ``write_table`` writes a table under the given name and returns the written table.
    """
    require_columns(scored, _REQUIRED_COLUMNS, "The insights report")
    spark = scored.sparkSession

    def write_keyword_tables() -> list[DataFrame]:
        materialized_keywords = materialize(top_keywords)
        return run_concurrently(
            spark,
            lambda: write_table("report", _report(scored, materialized_keywords)),
            lambda: write_table(
                "word_clouds",
                keywords.compute_word_cloud_weights(materialized_keywords),
            ),
        )

    keyword_tables, *chart_tables = run_concurrently(
        spark,
        write_keyword_tables,
        lambda: write_table("sentiment_boxes", charts.compute_box_plot_stats(scored)),
        lambda: write_table("rating_bars", charts.rating_bars(scored)),
        lambda: write_table("sentiment_trend", charts.compute_trend_line(scored)),
    )
    return Insights(*keyword_tables, *chart_tables)


def _report(scored: DataFrame, top_keywords: DataFrame) -> DataFrame:
    sections = (
        _build_report_section(
            top_keywords,
            section=F.col("side"),
            line_no=F.col("keyword_rank"),
            item=F.col("keyword"),
            value=F.col("mentions"),
            message=F.format_string(
                "'%s' is mentioned %d times.", "keyword", "mentions"
            ),
        ),
        _build_report_section(
            advice.recommend_by_keywords(top_keywords),
            section=F.lit(_RECOMMENDATION),
            item=F.col("rule_id"),
            value=F.lit(None),
        ),
        _build_report_section(
            best_app(scored),
            section=F.lit(advice.BEST_APP),
            line_no=F.lit(1),
            item=F.col("app_name"),
            value=F.col("mean_sentiment"),
            message=F.format_string(advice.BEST_APP_MESSAGE, "app_name"),
        ),
        _build_report_section(
            bias.get_bias_warnings(bias.compute_bias_metrics(scored)),
            section=F.lit(_BIAS),
            item=F.col("check_name"),
            value=F.col("measured"),
        ),
    )
    return reduce(DataFrame.unionByName, sections)


def _build_report_section(findings: DataFrame, **columns: Column) -> DataFrame:
    return findings.withColumns(columns).select(
        "section", "line_no", "item", F.col("value").cast("double"), "message"
    )
