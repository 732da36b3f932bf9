"""Continuous ingest of raw order lines.

Raw lines arrive as a stream (new Parquet files in a landing folder, or any streaming source
with the raw line schema); headers are a table read again at every micro-batch. Each micro-batch

1. compares the headers with those its earlier decisions were based on, and decides the new
   lines and the lines of every order whose header appeared or changed;
2. passes on what that adds to or takes from the orders' baskets, as changes of the product
   frequencies and pair counts;
3. ranks the co-occurrence lists of the products whose counts changed.

All of it is one update of a change store, labelled with the batch. A batch that stopped half-way
left nothing visible, and a batch that is replayed after its commit is skipped, so nothing is lost
or counted twice. `refresh` applies changed headers when no new line arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import ACCEPTED_STATUS, Params
from cartwise.operators import lines as L
from cartwise.operators.baskets import Cooccurrence, pair_count_changes
from cartwise.operators.ranking import all_model_lists
from cartwise.sources.changes import Snapshot, Table, Update
from cartwise.sources.tables import HEADERS_SCHEMA, RAW_LINES_SCHEMA

RAW_COLUMNS = RAW_LINES_SCHEMA.fieldNames()
_RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_LINES_SCHEMA.fields)

TABLES = {
    # Every raw line with the decision on it and the header behind that decision.
    "lines": Table(f"{_RAW_DDL}, header_customer_id bigint, header_status string, reason string", "copies long", summed=True),
    # The header last seen of each order with valid lines; its fields are null while there is none.
    "headers": Table("order_id long", "header struct<customer_id:bigint,status:string>"),
    "baskets": Table("order_id long, product_id long", "change long", summed=True),
    "frequencies": Table("product_id long", "freq long", summed=True),
    "pairs": Table("item_id long, recommended_id long", "co_count long", summed=True),
    "lists": Table("item_id long", "entries array<struct<recommended_id:bigint,rank_item:int,rank_score:double>>"),
}


def _until_closed(df: DataFrame, kept: ExitStack) -> DataFrame:
    """`df`, computed at its first use and kept by the executors until `kept` closes."""
    df = df.persist()
    kept.callback(df.unpersist)
    return df


@dataclass
class LineIngest:
    """State and outputs of one ingest pipeline, all under `out_dir`."""

    spark: SparkSession
    headers_path: str
    out_dir: str
    params: Params = Params()
    status: str = ACCEPTED_STATUS

    def _tables(self) -> Snapshot:
        return Snapshot(self.spark, self.out_dir, TABLES)

    def last_committed(self) -> int | None:
        """The newest batch whose results are visible."""
        return self._tables().label

    # ---- one micro-batch ------------------------------------------------------------

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last = self.last_committed()
        if last is None or batch_id > last:
            self._apply(batch_df, batch_id)

    def refresh(self) -> None:
        """Decide again the lines of orders whose headers appeared or changed since the last batch."""
        last = self.last_committed()
        if last is not None:
            self._apply(self.spark.createDataFrame([], RAW_LINES_SCHEMA), last)

    def _apply(self, raw: DataFrame, label: int) -> None:
        # What a batch looks up in all of history is read by several steps, and so kept until its end.
        with ExitStack() as kept:
            self._update(raw, label, lambda found: _until_closed(found, kept))

    def _update(self, raw: DataFrame, label: int, keep: Callable[[DataFrame], DataFrame]) -> None:
        before, update = self._tables(), Update(self.spark, self.out_dir, TABLES)
        decided, moved = self._see_headers(L.valid_lines(raw), before, update)
        moved = keep(moved)
        sold = self._decide_lines(raw, decided, moved, before, update)

        held = keep(before.current("baskets", lambda rows: rows.join(decided, "order_id", "left_semi")).drop("change"))
        gained = sold.join(held, ["order_id", "product_id"], "left_anti").withColumn("change", F.lit(1))
        lost = held.join(moved, "order_id", "left_semi").join(sold, ["order_id", "product_id"], "left_anti")
        changed = update.write("baskets", gained.unionByName(lost.withColumn("change", F.lit(-1))))
        update.write("frequencies", changed.groupBy("product_id").agg(F.sum("change").alias("freq")))
        pairs = update.write("pairs", pair_count_changes(held, changed))
        self._rank_lists(pairs.select("item_id").distinct(), before, update, keep)
        update.commit(label)

    def _see_headers(self, valid: DataFrame, before: Snapshot, update: Update) -> tuple[DataFrame, DataFrame]:
        """The headers, as of now, of the orders that this batch must look at, and the ids of
        earlier orders whose header is not the one seen before."""
        headers = self.spark.read.schema(HEADERS_SCHEMA).parquet(self.headers_path)
        header = F.struct("customer_id", "status")
        seen = before.current("headers").withColumnRenamed("header", "seen")
        stale = seen.join(headers, "order_id", "left").filter(~header.eqNullSafe(F.col("seen"))).select("order_id")
        orders = valid.select("order_id").unionByName(stale).distinct()
        # Stored before use: the header table may change while the batch runs.
        decided = update.write("headers", orders.join(headers, "order_id", "left").withColumn("header", header))
        moved = seen.join(decided, "order_id").filter(~F.col("header").eqNullSafe(F.col("seen"))).select("order_id")
        return decided, moved

    def _decide_lines(
        self, raw: DataFrame, decided: DataFrame, moved: DataFrame, before: Snapshot, update: Update
    ) -> DataFrame:
        """Store the decisions on new lines and on those of moved orders, whose old decisions are
        taken back; returns the (order_id, product_id) accepted now."""
        old = before.current(
            "lines",
            lambda rows: rows.filter(F.col("reason").isin(*L.HEADER_REASONS)).join(moved, "order_id", "left_semi"),
        )
        lines = raw.select(*RAW_COLUMNS, F.lit(1).cast("long").alias("copies")).unionByName(old.select(*RAW_COLUMNS, "copies"))
        headers = decided.select("order_id", "header.*").filter(F.col("status").isNotNull())
        now = L.classify_lines(lines, headers, self.status)
        taken_back = old.withColumn("copies", -F.col("copies"))
        stored = update.write("lines", now.unionByName(taken_back.select(now.columns)))
        accepted = stored.filter((F.col("reason") == "accepted") & (F.col("copies") > 0))
        return accepted.select("order_id", "product_id").distinct()

    def _rank_lists(
        self, seeds: DataFrame, before: Snapshot, update: Update, keep: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rank the lists of `seeds` again. Short lists are padded with the highest product ids:
        when those change, every product with fewer than K neighbours is ranked too."""
        k = self.params.k
        freq = update.current("frequencies")

        def highest(products: DataFrame) -> list[int]:
            return [r[0] for r in products.select("product_id").orderBy(F.desc("product_id")).limit(k + 1).collect()]

        if highest(freq) != highest(before.current("frequencies")):
            degree = update.current("pairs").groupBy("item_id").agg(F.count(F.lit(1)).alias("degree"))
            seeds = seeds.unionByName(degree.filter(F.col("degree") < k).select("item_id")).distinct()
        pairs = update.current("pairs", lambda rows: rows.join(seeds, "item_id", "left_semi"))
        # Ranking and padding read these pairs several times, so they are added up once.
        edges = keep(pairs).withColumns({"f_i": F.lit(None).cast("long"), "f_j": F.lit(None).cast("long")})
        # These lists rank by co_count alone: no frequencies or totals are needed.
        co = Cooccurrence(baskets=edges, freq=freq, edges=edges, totals={"n": 0, "f_max": 0, "p": 0})
        lists = all_model_lists(co, self.params, ("co",)).groupBy("item_id").agg(
            F.collect_list(F.struct("recommended_id", "rank_item", "rank_score")).alias("entries")
        )
        update.write("lists", seeds.join(lists, "item_id", "left"))

    # ---- running the stream ------------------------------------------------------------

    def start(self, raw_stream: DataFrame, checkpoint_location: str, available_now: bool = True):
        """Start the streaming query; with `available_now` it consumes what has arrived and stops."""
        writer = raw_stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint_location
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    # ---- reading the maintained tables ----------------------------------------------

    def accepted_lines(self) -> DataFrame:
        """The clean lines table: order_lines over everything ingested so far."""
        lines = self._tables().current("lines", lambda rows: rows.filter(F.col("reason") == "accepted"))
        return lines.select(
            "order_id", "product_id", F.col("product_qty").alias("prod_qty"),
            F.coalesce("header_customer_id", "customer_id").alias("customer_id"),
            F.col("date_created").alias("dt"), F.col("header_status").alias("status"),
        ).distinct()

    def rejected_lines(self) -> DataFrame:
        """The raw lines not accepted, with their reason and number of copies."""
        lines = self._tables().current("lines", lambda rows: rows.filter(F.col("reason") != "accepted"))
        return lines.select(*RAW_COLUMNS, "reason", "copies")

    def line_rejections(self) -> DataFrame:
        """(reason, n_rows) over every raw row ingested, repeats included."""
        return self._tables().current("lines").groupBy("reason").agg(F.sum("copies").alias("n_rows"))

    def item_frequency(self) -> DataFrame:
        """(product_id, freq, support)."""
        tables = self._tables()
        n = tables.current("baskets").select(F.countDistinct("order_id")).scalar()
        support = F.try_divide(F.col("freq").cast("double"), n.cast("double")).alias("support")
        return tables.current("frequencies").select("product_id", "freq", support)

    def pair_counts(self) -> DataFrame:
        """(item_id, recommended_id, co_count)."""
        return self._tables().current("pairs")

    def recs_co(self) -> DataFrame:
        """The current co lists: (item_id, recommended_id, rank_item, rank_score)."""
        return self._tables().current("lists").select("item_id", F.inline("entries"))


def raw_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines arriving as Parquet files in `landing_dir`, oldest file first."""
    return (
        spark.readStream.schema(RAW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
