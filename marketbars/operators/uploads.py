"""Upload history operators: file version selection, auditing and reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.cleaning import cast_bars, drop_incomplete, is_complete
from marketbars.operators.csv_rows import (
    has_symbol_column,
    split_into_chunks,
    parse_text_rows,
    parse_typed_rows,
    with_header_names,
)
from marketbars.operators.notifications import csv_creations, filter_csv
from marketbars.runtime import union_all
from marketbars.schema import (
    BAR_FIELDS,
    BAR_ORDER,
    FILE_KEY,
    COLUMN_ALIASES,
    UPLOAD_ORDER,
)


def get_first_uploads(objects: DataFrame) -> DataFrame:
    """Return each object's first upload. Files are read once, so this is the version ingested."""
    return _deduplicate_uploads(objects, [F.asc(name) for name in UPLOAD_ORDER])


def get_latest_uploads(objects: DataFrame) -> DataFrame:
    """Return each object's latest upload."""
    return _deduplicate_uploads(objects, [F.desc(name) for name in UPLOAD_ORDER])


def audit_files(objects: DataFrame) -> DataFrame:
    """Validate the header of each CSV upload and count its total, ragged and complete rows."""
    chunks = split_into_chunks(
        filter_csv(objects).select("version_id", "symbol_tag", "content")
    )
    header_checks = (
        F.arrays_overlap("names", F.lit(list(COLUMN_ALIASES[field])))
        for field in BAR_ORDER
    )
    symbol_source = (
        F.when(has_symbol_column(), "column")
        .when(F.col("symbol_tag").isNotNull(), "tag")
        .otherwise("none")
    )
    audit_cols = {
        "header_ok": reduce(and_, header_checks),
        "symbol_source": symbol_source,
    }
    parsed_df = cast_bars(
        parse_text_rows(
            with_header_names(chunks).withColumns(audit_cols), keep_empty=True
        )
    )
    complete_bar_date = F.when(is_complete(), F.col("trade_date"))
    return parsed_df.groupBy("version_id", *audit_cols).agg(
        F.count("is_ragged").alias("n_rows"),
        F.count_if("is_ragged").alias("n_ragged"),
        F.count(complete_bar_date).alias("n_complete"),
        F.min(complete_bar_date).alias("first_date"),
        F.max(complete_bar_date).alias("last_date"),
    )


def diff_rewritten_files(objects: DataFrame) -> DataFrame:
    """Return the bars added or removed between the first and latest upload of each CSV file."""
    sort_key = F.struct(*UPLOAD_ORDER)
    first_last_ids = (
        filter_csv(objects)
        .groupBy(*FILE_KEY)
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter("first != last")
        .selectExpr(
            "stack(2, first.version_id, false, last.version_id, true) AS (version_id, is_last)"
        )
    )
    versions = objects.join(first_last_ids, "version_id").drop(*UPLOAD_ORDER)
    return (
        drop_incomplete(parse_typed_rows(split_into_chunks(versions)))
        .groupBy(*FILE_KEY, *BAR_FIELDS)
        .agg(
            F.bool_or("is_last").alias("in_last"),
            F.bool_or(~F.col("is_last")).alias("in_first"),
        )
        .filter("in_last != in_first")
        .selectExpr(*FILE_KEY, *BAR_FIELDS, "IF(in_last, 'added', 'removed') AS change")
    )


def reconcile_with_notifications(
    objects: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Reconcile CSV uploads with notifications, returning counts and a status for each file."""
    creation_events = (
        csv_creations(notifications).select(*FILE_KEY, "notice_id").distinct()
    )
    uploads = filter_csv(objects).select(
        *FILE_KEY, F.sha2("content", 256).alias("digest")
    )
    status = (
        F.when(F.count("notice_id") == 0, "never_announced")
        .when(F.count("digest") == 0, "missing_object")
        .when(F.min("digest") != F.max("digest"), "rewritten")
        .otherwise("ok")
    )
    return (
        union_all([creation_events, uploads])
        .groupBy(*FILE_KEY)
        .agg(
            F.count("notice_id").alias("n_notices"),
            F.count("digest").alias("n_uploads"),
            status.alias("status"),
        )
    )


def extract_uploaded_bars(objects: DataFrame) -> DataFrame:
    """Extract the complete bars from each CSV file's first upload, including duplicates."""
    files = get_first_uploads(filter_csv(objects)).select("symbol_tag", "content")
    return drop_incomplete(parse_typed_rows(split_into_chunks(files))).select(
        *BAR_FIELDS
    )


def _deduplicate_uploads(objects: DataFrame, order_by: list[Column]) -> DataFrame:
    """Keep the top-ranked upload of each object according to ``order_by``.

    Ranking uses only metadata columns, and each task emits one upload per object.
    """
    row_number = F.row_number().over(Window.partitionBy(*FILE_KEY).orderBy(*order_by))
    selected_ids = objects.select("version_id", row_number.alias("place")).filter(
        "place = 1"
    )
    return objects.join(selected_ids, "version_id", "semi")
