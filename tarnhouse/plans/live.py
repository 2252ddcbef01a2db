"""The streaming pipeline: apply the feed's sales, returns and prices to Bronze, Silver and Gold between daily runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.incremental.corrections import MERGED_SALES_SQL, read_corrected_silver
from tarnhouse.operators.conform import decimals_to_doubles, union_by_name
from tarnhouse.plans import gold
from tarnhouse.plans.bronze import ingest_deliveries, create_scratch_lake
from tarnhouse.plans.silver import PRODUCT_CTE, refresh_silver
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.feed import (
    PRICE_CHANGES_CTE,
    RETURN_MESSAGES_CTE,
    SENT_DATE,
    malformed_messages,
    read_feed,
    with_sent_date,
)
from tarnhouse.sources.raw import RAW_PREFIX, RawTables
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import TableBuild, Lake
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.state import StateFile
from tarnhouse.storage.table import BucketedTable
from tarnhouse.streaming.bronze import BronzeFeed
from tarnhouse.streaming.followers import (
    StreamingProductsTable,
    StreamingReturnsTable,
    StreamingSalesTable,
)

# The job's subfolder under the lake's `live` folder, and the feed's lineage identifier.
LIVE_RUN = "run"
FEED_SOURCE = ("Bronze", "feed_messages")


class StreamingPipeline(BronzeFeed):
    """Stores every delivered message in Bronze, quarantines malformed ones, and updates the lake's Silver and Gold.

    Each micro-batch rewrites only the affected Silver buckets. Gold is then computed from running totals per product,
    so a price change reprices past order lines without reading them. The four Gold tables are published atomically.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, f"{lake.root}/live/{LIVE_RUN}", lake.formats)
        self.lake = lake
        self.quarantine = BucketedTable(
            self.spark,
            f"{self.root}/quarantine",
            [SENT_DATE],
            file_format=lake.formats.path,
        )
        self._sales = StreamingSalesTable(
            self.spark, f"{self.root}/sales", self.file_formats
        )
        self._returns = StreamingReturnsTable(
            self.spark, f"{self.root}/returns", self.file_formats
        )
        products = StreamingProductsTable(
            self.spark, f"{self.root}/product", self.file_formats
        )
        self._followers = {
            "sales": self._sales,
            "returns": self._returns,
            "product": products,
        }
        self._published = StateFile(self.spark, f"{self.root}/published")

    def recover(self) -> None:
        """Reapply the feed's changes to Silver and Gold if a daily run has rebuilt them since the last batch."""
        self._take_over_silver()
        if self._published.load().get("silver") != self.lake.silver.revision():
            self._publish()

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self._take_over_silver()
        steps = [
            super().apply,
            self._set_aside,
            *(streaming_table.apply for streaming_table in self._followers.values()),
        ]
        run_in_parallel(self.spark, lambda step: step(batch_df, batch), steps)
        self._publish()

    def _set_aside(self, messages_df: DataFrame, batch: int) -> None:
        malformed_df = materialize(with_sent_date(malformed_messages(messages_df)))
        self.quarantine.accumulate(
            malformed_df, lambda df: df.dropDuplicates(["message_id"]), batch
        )

    def _take_over_silver(self) -> None:
        """Bootstrap the bucketed streaming tables from a daily run's output. Only this step processes whole tables."""
        silver = read_corrected_silver(self.lake)
        snapshots = {
            table: silver.read(table)
            for table in self._followers
            if not silver.is_streamed(table)
        }
        self._require_own_formats()
        if snapshots:
            run_in_parallel(
                self.spark,
                lambda table: self._followers[table].start_from(snapshots[table]),
                snapshots,
            )
            self._show_silver()

    def _require_own_formats(self) -> None:
        """Reject storage format changes, because a copy started later would miss the earlier batches."""
        state = self._published.load()
        formats = [self.lake.formats.path, self.lake.formats.catalog]
        if "formats" not in state:
            self._published.save(state, formats=formats)
        elif state["formats"] != formats:
            raise ValueError(
                f"the live run of this lake keeps the formats {state['formats']}, not {formats}"
            )

    def _show_silver(self) -> None:
        self.lake.silver.hand_over(
            {name: table.folder for name, table in self._followers.items()}, FEED_SOURCE
        )

    def _publish(self) -> None:
        self._show_silver()
        silver = self.lake.silver.current()
        territory_totals_df = self._sales.totals_per_territory()
        product = silver.read("product")
        territory = silver.read("territory")
        territory_metrics_df = gold.territory_metrics_from_totals(
            territory_totals_df, product, territory
        )
        monthly_metrics_df = gold.compute_monthly_metrics(
            self._sales.totals_per_month(), product
        )
        self.lake.gold.publish(
            {
                "product_performance": _make_gold_build(
                    gold.compute_product_metrics(territory_totals_df, product), "sales"
                ),
                "territory_performance": _make_gold_build(
                    territory_metrics_df, "sales", "territory"
                ),
                "monthly_finance_performance": _make_gold_build(
                    monthly_metrics_df, "sales"
                ),
                "returns_performance": _make_gold_build(
                    gold.compute_returns_metrics(self._returns.totals(), product),
                    "returns",
                ),
            }
        )
        self._published.save(self._published.load(), silver=self.lake.silver.revision())


def run_streaming_pipeline(
    lake: Lake,
    feed_df: DataFrame,
    checkpoint_dir: str | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Stream feed messages into a lake built by the daily pipeline, using the lake's storage formats.

    The query resumes from `checkpoint_dir`. With a `trigger_interval` it runs until stopped; otherwise it stops once
    it has caught up. Unsupported formats are rejected before anything is written. The stream must be paused during
    a daily run; afterwards it reapplies all earlier changes to the rebuilt tables.
    """
    pipeline = StreamingPipeline(lake)
    pipeline.recover()
    pipeline.start(feed_df, checkpoint_dir, trigger_interval).awaitTermination()


def query_live_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake from a data folder, replay its feed, and return all Gold rows from the path and catalog copies."""
    lake = create_scratch_lake(spark, formats=Formats(path="orc", catalog="parquet"))
    ingest_deliveries(
        lake, list(RawTables(spark, folder).deliveries.values()), RAW_PREFIX
    )
    refresh_silver(lake)
    gold.refresh_gold(lake)
    StreamingPipeline(lake).replay(read_feed(spark, folder))

    def with_storage_metadata(table: str, storage: str, df: DataFrame) -> DataFrame:
        metrics_df = gold.to_stacked_schema(table, df)
        file_extension = F.substring_index("_metadata.file_name", ".", -1).alias(
            "storage_format"
        )
        return metrics_df.select(
            "table_name",
            F.lit(storage).alias("storage"),
            file_extension,
            *metrics_df.columns[1:],
        )

    return union_by_name(
        with_storage_metadata(*table_copy)
        for table_copy in lake.gold.current().copies()
    )


def _make_gold_build(metrics_df: DataFrame, *source_tables: str) -> TableBuild:
    return TableBuild(
        decimals_to_doubles(metrics_df),
        tuple(("Silver", table) for table in sorted(["product", *source_tables])),
    )


LIVE_GOLD_SQL = f"""
WITH sales AS (SELECT * EXCLUDE (merge_action) FROM ({MERGED_SALES_SQL})),
exported_product AS (WITH {PRODUCT_CTE} SELECT * FROM product),
{PRICE_CHANGES_CTE}, {RETURN_MESSAGES_CTE},
new_prices AS (
    SELECT product_key, product_cost AS new_cost, product_price AS new_price FROM price_changes
    WHERE product_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY sent_ts DESC, message_id DESC) = 1
),
product AS (
    SELECT DISTINCT exported_product.* REPLACE (
        coalesce(new_cost, product_cost) AS product_cost, coalesce(new_price, product_price) AS product_price
    )
    FROM exported_product LEFT JOIN new_prices USING (product_key)
),
silver_returns AS (
    SELECT product_key, return_quantity FROM raw_returns
    UNION ALL SELECT product_key, return_quantity FROM return_messages WHERE well_formed
),
{gold.METRICS_CTE}
SELECT table_name, unnest(['path', 'catalog']) AS storage, unnest(['orc', 'parquet']) AS storage_format,
    * EXCLUDE (table_name)
FROM ({gold.STACKED_METRICS_SQL})"""
