"""Pre-run audit of the files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    regexp_extract,
    when,
)

from matchcast.schemas import GRANULARITIES
from matchcast.sources.documents import DOCUMENT_KINDS, file_status, parse_json_elements
from matchcast.sources.feature_files import LANDED_FEATURE_PATTERN
from matchcast.sources.landing import repartition_files
from matchcast.sources.lines import split_nonempty_lines

OTHER_KIND = "other"


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``kind``, ``status`` and, if it is readable, its ``records`` count."""
    path = col("path")
    body = col("body")
    kind = col("kind")
    inferred_kind = coalesce(
        *(
            when(path.rlike(doc_kind.path_pattern), doc_kind.name)
            for doc_kind in DOCUMENT_KINDS
        ),
        nullif(regexp_extract(path, LANDED_FEATURE_PATTERN, 2), lit("")),
        lit(OTHER_KIND),
    )
    csv_record_count = greatest(array_size(split_nonempty_lines(body)) - 1, lit(0))
    classified_df = (
        repartition_files(files_df.select("path", "body"))
        .withColumn("kind", inferred_kind)
        .withColumns(
            {
                "csv_records": when(
                    kind.isin(*GRANULARITIES) & (body != ""), csv_record_count
                ),
                "body": when(
                    kind.isin([doc_kind.name for doc_kind in DOCUMENT_KINDS]), body
                ),
            }
        )
    )
    record_count = coalesce("csv_records", array_size("elements")).cast("bigint")
    status = when(kind == OTHER_KIND, "ignored").otherwise(file_status(col("records")))
    return (
        parse_json_elements(classified_df, "unused:string")
        .withColumn("records", record_count)
        .select("path", "kind", status.alias("status"), "records")
    )
