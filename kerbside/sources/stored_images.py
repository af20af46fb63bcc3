"""Per-job access to stored images: a narrow metadata index for filtering, and image bytes for accepted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from kerbside.operators import media
from kerbside.operators.rows import prefilter_by_keys, salted_lookup
from kerbside.session import run_concurrently
from kerbside.sources.lake import Lake

SIZE_SCHEMA = "address string, saved_at timestamp, size_bytes bigint"
METADATA_SCHEMA = f"{SIZE_SCHEMA}, image_format string, image_width int, image_height int, image_dimensions string, image_size_kb double"


class StoredImages:
    """Image lookups that index each new file once, without a shuffle. ``sizes_only`` skips reading image headers.

    In both lookups, ``url_col`` is the join key holding the file address and ``id_cols`` uniquely identify each row.
    The input DataFrame is evaluated more than once, so it should be cached.
    """

    def __init__(self, lake: Lake, job: str, sizes_only: bool = False) -> None:
        self._lake, self._job = lake, job
        self._describe = media.with_size if sizes_only else media.measure
        self.index = lake.batch_table(
            f"control/image_index/{job}", SIZE_SCHEMA if sizes_only else METADATA_SCHEMA
        )

    def _measure_new_files(self) -> None:
        source = self._lake.source("stored_files")
        for new_files_df, batch_id in self._lake.new_load(
            f"image_index/{self._job}", source, "address"
        ):
            self.index.append(self._describe(new_files_df), batch_id)

    def attach_measures(
        self, df: DataFrame, url_col: str, id_cols: Sequence[str]
    ) -> DataFrame:
        """Join image metadata onto ``df``. The index is refreshed concurrently while ``df`` is computed."""
        run_concurrently(self._lake.spark, [self._measure_new_files, df.count])
        metadata_df = prefilter_by_keys(
            self.index.read().withColumnRenamed("address", url_col), df, [url_col]
        )
        return salted_lookup(df, metadata_df, [url_col], id_cols)

    def attach_bytes(
        self, enriched_df: DataFrame, url_col: str, id_cols: Sequence[str]
    ) -> DataFrame:
        """Join ``image_binary`` onto rows that already have image metadata.

        The scan is limited to the rows' ``saved_at`` range and filtered by address before any shuffle.
        """
        saved_at = col("saved_at")
        matched_df = enriched_df.filter(isnotnull("size_bytes"))
        time_range = matched_df.agg(
            unix_micros(F.min(saved_at)), unix_micros(F.max(saved_at))
        ).first()
        in_time_range = saved_at.between(
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in time_range)
        )
        stored_df = self._lake.input("stored_files").filter(
            in_time_range | saved_at.isNull()
        )
        content_df = stored_df.select(
            col("address").alias(url_col), col("content").alias("image_binary")
        )
        return salted_lookup(
            enriched_df,
            prefilter_by_keys(content_df, matched_df, [url_col]),
            [url_col],
            id_cols,
        )
