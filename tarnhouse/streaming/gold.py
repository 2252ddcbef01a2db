"""Gold tables updated incrementally from a stream, using the same metric definitions as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.incremental.corrections import LATEST_LINES_CTE
from tarnhouse.incremental.sales import IncrementalAggregate, SalesHistory
from tarnhouse.operators.conform import sum_by_key, decimals_to_doubles, latest_per_key
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.gold import (
    TERRITORY_NAMES,
    compute_product_metrics,
    compute_territory_metrics,
)
from tarnhouse.plans.silver import (
    LINE_KEY,
    PRODUCT_CTE,
    SilverView,
    union_sales_exports,
    sales_export_names,
)
from tarnhouse.sources.feed import MESSAGE_ORDER, read_feed, well_formed_sales
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import Layer
from tarnhouse.storage.scratch import materialize, new_scratch_path
from tarnhouse.storage.state import StateFile
from tarnhouse.storage.table import BucketedTable
from tarnhouse.streaming.job import StreamJob


class LiveProductPerformance(StreamJob):
    """Maintain product performance metrics from the feed, using the latest message for each order line.

    Each batch is converted to signed deltas: +1 for a line's new version and -1 for the version it replaces. These
    are added to running totals per product, and only the Gold rows of affected products are refreshed. The current
    versions, the totals and the Gold table are bucketed by key, so a batch reads only the affected buckets.
    """

    _VERSION = (*MESSAGE_ORDER, "product_key", "order_quantity")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        product: DataFrame,
        formats: Formats = Formats(),
    ):
        super().__init__(spark, root, formats)
        self._product = product
        self._movements = self._ledger("movements")
        self._lines = BucketedTable(
            spark, f"{root}/lines", LINE_KEY, file_format=formats.path
        )
        self._totals = BucketedTable(
            spark, f"{root}/totals", ["product_key"], file_format=formats.path
        )
        self._gold = BucketedTable(
            spark,
            f"{root}/product_performance",
            ["product_key"],
            file_format=formats.path,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return well_formed_sales(stream).select(*LINE_KEY, *self._VERSION)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Persist the deltas first, so that a retried batch applies exactly the same ones.
        deltas = self._movements.append(self._movements_of(batch_df), batch)
        latest_df = deltas.filter("sign > 0").drop("sign")
        self._lines.accumulate(
            latest_df,
            lambda versions: latest_per_key(versions, LINE_KEY, MESSAGE_ORDER),
            batch,
        )
        product_deltas = deltas.filter("order_quantity != 0").selectExpr(
            "product_key", "sign * order_quantity AS units", "sign AS orders"
        )
        self._totals.accumulate(
            product_deltas, lambda totals: sum_by_key(totals, ["product_key"]), batch
        )
        self._renew(materialize(product_deltas.select("product_key").distinct()))

    def read(self) -> DataFrame:
        return self._gold.read()

    def _renew(self, changed_keys: DataFrame) -> None:
        totals = self._totals.read(self._totals.partitions_of(changed_keys)).join(
            changed_keys, "product_key", "left_semi"
        )
        metrics = decimals_to_doubles(compute_product_metrics(totals, self._product))
        partitions = None
        if self._gold.exists():
            partitions = self._gold.partitions_of(changed_keys)
            metrics = metrics.unionByName(
                self._gold.read(partitions).join(
                    changed_keys, "product_key", "left_anti"
                )
            )
        self._gold.replace(metrics, partitions)

    def _movements_of(self, messages: DataFrame) -> DataFrame:
        """Compute signed deltas. Duplicate or stale messages yield none, being no newer than the stored version."""
        key_columns = list(LINE_KEY)
        version = F.struct(*self._VERSION)
        incoming_df = messages.select(*key_columns, version.alias("offered"))
        versions = incoming_df.withColumn(
            "held", F.when(F.lit(False), F.col("offered"))
        )
        if self._lines.exists():
            existing_df = self._lines.read(self._lines.partitions_of(incoming_df))
            versions = versions.unionByName(
                existing_df.select(*key_columns, version.alias("held")),
                allowMissingColumns=True,
            )
        return (
            versions.groupBy(*key_columns)
            .agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
            .filter("offered > held OR held IS NULL")
            .selectExpr(
                *key_columns, "explode(map(1L, offered, -1L, held)) AS (sign, version)"
            )
            .filter("version IS NOT NULL")
            .select(*key_columns, "sign", "version.*")
        )


class LiveTerritoryPerformance(StreamJob):
    """Maintain territory performance metrics with a batch backfill followed by a stream of exported rows.

    Batch and streaming loads write to the same Silver and Gold tables, so a row received through both counts once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        product: DataFrame,
        territory: DataFrame,
        formats: Formats = Formats(),
    ):
        super().__init__(spark, root, formats)
        self.history = SalesHistory(spark, f"{root}/sales", formats.path)
        self.ledgers.append(self.history.lines)
        self._gold = IncrementalAggregate(
            self.history,
            f"{root}/territory_performance",
            lambda order_lines: compute_territory_metrics(
                order_lines, product, territory
            ),
            TERRITORY_NAMES,
            partition=F.lit(0),
        )

    def take_over(self, bronze: Layer) -> None:
        """Backfill from the sales exports stored by batch runs, unless this Bronze revision is already loaded."""
        state_file = StateFile(self.spark, f"{self.root}/handover")
        state = state_file.load()
        revision = bronze.revision()
        if state.get("bronze") != revision:
            self.backfill(union_sales_exports(bronze.current()))
            state_file.save(state, bronze=revision)

    def backfill(self, export_df: DataFrame) -> None:
        """Load exported rows in batch mode. The stream must not be running at the same time."""
        self.history.add(export_df)
        self._gold.catch_up()

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # The sales history deduplicates rows, so retries are idempotent without tracking the batch ID.
        self.backfill(batch_df)

    def read(self) -> DataFrame:
        return self._gold.read()


def query_live_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a data folder's feed into product performance."""
    product = materialize(SilverView(spark, folder).read("product"))
    return LiveProductPerformance(
        spark, new_scratch_path(spark, "products"), product
    ).replay(read_feed(spark, folder))


def query_batch_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a data folder's earlier sales exports in batch mode, then stream the latest export."""
    silver = SilverView(spark, folder)
    lake = create_scratch_lake(spark)
    *earlier_exports, latest_export = sales_export_names(silver.bronze)
    lake.bronze.attach(
        {table: silver.bronze.deliveries[table].path for table in earlier_exports}
    )
    product = materialize(silver.read("product"))
    territory = silver.read("territory")
    job = LiveTerritoryPerformance(
        spark, f"{lake.root}/live/territory_performance", product, territory
    )
    job.take_over(lake.bronze)
    return job.replay(silver.bronze.read(latest_export))


LIVE_PRODUCT_PERFORMANCE_SQL = f"""
WITH {LATEST_LINES_CTE}, {PRODUCT_CTE}
SELECT product_key, model_name AS product_name, product_category,
    sum(order_quantity::DECIMAL(20, 0) * product_price)::DOUBLE AS total_revenue,
    sum(order_quantity)::BIGINT AS units_sold, count(*) AS total_orders
FROM latest_lines JOIN product USING (product_key) WHERE order_quantity <> 0 GROUP BY ALL HAVING total_revenue > 0"""
