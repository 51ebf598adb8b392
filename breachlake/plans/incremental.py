"""A lake whose feeds grow by merging newly landed drops, and shrink by taking faulty ones back out.

Each merge adds one *part* to a feed: the rows of its drops, the first cleaned row of each incident among them, and how
often each value of the median columns occurs. All of it follows from the part's own rows. So a merge never reads or
cleans earlier rows again, the medians come from summed counts, and to withdraw a file only the parts that hold it are
made anew. Between parts, only the keys are compared: an incident keeps its first row in file order, and the rows that
lose to it are listed. Silver then equals a full rebuild from the rows that the lake holds.

The list of a feed's parts is one product of the lake. It is replaced at once, so a merge that is cut off leaves no trace.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.functions.flags import rounded_delta, safe_ratio, threshold_flag
from breachlake.functions.numeric import finite, is_missing
from breachlake.operators.clean import keep_first
from breachlake.operators.ordering import medians_of_counts, unpivot_values
from breachlake.plans import incidents as inc
from breachlake.plans import silver
from breachlake.plans.durable import SOURCE, DurableLake

BRONZE = "bronze"
ORDER = list(inc.FILE_ORDER)


class DropLake(DurableLake):
    """A lake in a fixed folder, whose Bronze feeds consist of parts."""

    def parts(self, name: str) -> list[str]:
        """Folders of the feed's parts, one for each merge."""
        if self.newest(f"{BRONZE}/{name}") is None:
            return []
        return sorted(r[0] for r in self.spark.read.text(self.path(BRONZE, name)).collect())

    def of_parts(self, name: str, table: str) -> DataFrame:
        """One table of all parts of a feed: ``rows``, ``files``, ``firsts`` or ``values``."""
        return self.spark.read.parquet(*[f"{part}/{table}" for part in self.parts(name)])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.of_parts(name, "rows") if layer == BRONZE else super().read(layer, name)

    def raw(self, name: str) -> DataFrame:
        return self.read(BRONZE, name) if name in self.feeds else super().raw(name)

    def set_parts(self, name: str, parts: list[str]) -> None:
        def write(path: str) -> None:
            self.note(f"{SOURCE}drops of {name}", "merged")
            self.spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1).write.text(path)

        self.save(BRONZE, name, write)


def open_drop_lake(spark: SparkSession, root: str, config_dir: str) -> DropLake:
    """The lake in the folder ``root``, new or left by an earlier session; configuration tables come from ``config_dir``."""
    return DropLake(spark, config_dir, root, inc.FEEDS)


# ----------------------------------------------------------------------------- parts
#: Typed, normalised and constant-filled rows of each feed, before deduplication (file order kept).
_CLEANED = {inc.INCIDENTS: silver.prepare_incidents, inc.FINANCIAL: silver.prepare_financial, inc.MARKET: silver.prepare_market}


def _values(df: DataFrame, n_rows: int, n_firsts: int) -> DataFrame:
    """The values of the median columns, each counting as so many rows and so many first rows."""
    values = unpivot_values(df, inc.INCIDENT_MEDIAN_FILLS)
    return values.select("column_name", finite(F.col("value")).alias("value"), F.lit(n_rows).alias("n_rows"), F.lit(n_firsts).alias("n_firsts"))


def _write_part(lake: DropLake, name: str, drops: DataFrame, kind: str = "part") -> str:
    part = f"{lake.root}/{BRONZE}/{name}/{kind}-{uuid4().hex}"
    read = lake.spark.read.parquet
    drops.write.parquet(f"{part}/rows")
    rows = read(f"{part}/rows")
    rows.select("src_file").distinct().withColumn("part", F.lit(part)).write.parquet(f"{part}/files")
    keep_first(rows, [inc.KEY], ORDER, _CLEANED[name]).write.parquet(f"{part}/firsts")
    if name == inc.INCIDENTS:
        values = _values(rows, 1, 0).unionByName(_values(read(f"{part}/firsts"), 0, 1))
        values.groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_firsts").alias("n_firsts")).write.parquet(f"{part}/values")
    return part


def _of_files(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose file is (``left_semi``) or isn't (``left_anti``) among ``files``."""
    named = files.select(F.col("src_file").alias("_file")).distinct()
    return df.join(named, F.col("src_file").eqNullSafe(F.col("_file")), how)


def merge_drops(lake: DropLake, name: str, drops: DataFrame) -> bool:
    """Add the rows of newly landed drops to a feed; False if all their files are in it already.

    A file is known by its ``src_file``. To replace one by a corrected version, withdraw it first.
    """
    parts = lake.parts(name)
    if parts:
        drops = _of_files(drops, lake.of_parts(name, "files"), "left_anti")
        if drops.isEmpty():
            return False
    lake.set_parts(name, [*parts, _write_part(lake, name, drops)])
    return True


def merge_batch(lake: DropLake, name: str, rows: DataFrame, batch_id: int) -> bool:
    """Add the rows of a stream's micro-batch to a feed; False if that batch is in it already.

    One file's rows may come in several batches. Files must not be withdrawn while the stream may still repeat a batch.
    """
    parts, kind = lake.parts(name), f"batch-{batch_id}"
    if any(part.rpartition("/")[2].startswith(f"{kind}-") for part in parts):
        return False
    lake.set_parts(name, [*parts, _write_part(lake, name, rows, kind)])
    return True


def withdraw_drops(lake: DropLake, name: str, files: DataFrame) -> bool:
    """Take the files that ``files.src_file`` names out of a feed; False if it holds none of them."""
    parts = lake.parts(name)
    if not parts:
        return False
    hit = {r["part"] for r in _of_files(lake.of_parts(name, "files"), files, "left_semi").select("part").distinct().collect()}
    if hit:
        held = lake.spark.read.parquet(*[f"{part}/rows" for part in sorted(hit)])
        lake.set_parts(name, [*(p for p in parts if p not in hit), _write_part(lake, name, _of_files(held, files, "left_anti"))])
    return bool(hit)


# ----------------------------------------------------------------------------- Silver
def _losers(lake: DropLake, name: str) -> DataFrame:
    """First rows of a part whose incident has an earlier row in another part: key, file order and median columns."""
    more = inc.INCIDENT_MEDIAN_FILLS if name == inc.INCIDENTS else []
    firsts = lake.of_parts(name, "firsts").select(inc.KEY, *ORDER, *more)
    place = F.struct(*ORDER)
    repeated = firsts.groupBy(F.col(inc.KEY).alias("_key")).agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    return firsts.join(repeated, F.col(inc.KEY).eqNullSafe(F.col("_key")) & (place > F.col("_first"))).select(*firsts.columns)


def first_rows(lake: DropLake, name: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned first row of each incident over all parts, and the rows that lost to them (a written table)."""
    firsts = lake.of_parts(name, "firsts")
    if len(lake.parts(name)) == 1:
        return firsts, firsts.limit(0)
    losers = lake.write(_losers(lake, name), "staging", f"{name}_losers")
    gone = losers.select(*[F.col(c).alias(f"_{c}") for c in (inc.KEY, *ORDER)])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (inc.KEY, *ORDER)]
    return firsts.join(gone, same, "left_anti"), losers


def _incident_medians(lake: DropLake, losers: DataFrame) -> tuple[dict, dict]:
    """Medians over all rows, for fills, and over the filled first rows, for the label."""
    values = lake.of_parts(inc.INCIDENTS, "values")
    fills = medians_of_counts(values.select("column_name", "value", F.col("n_rows").alias("n")), inc.INCIDENT_MEDIAN_FILLS)
    kept = values.unionByName(_values(losers, 0, -1))
    filled = F.col("value")
    for c, median in fills.items():
        filled = F.when(filled.isNull() & (F.col("column_name") == c), F.lit(median)).otherwise(filled)
    return fills, medians_of_counts(kept.select("column_name", filled.cast("double").alias("value"), F.col("n_firsts").alias("n")), inc.LABEL_INPUTS)


def _silver(lake: DropLake, name: str) -> DataFrame:
    firsts, losers = first_rows(lake, name)
    df = firsts.drop(*ORDER)
    if name == inc.FINANCIAL:
        return df.withColumns({
            "proporcao_seguro": safe_ratio(F.col("insurance_payout_usd"), F.col("total_loss_usd"), 4),
            "flag_resgate_pago": threshold_flag(F.col("ransom_paid_usd") > 0),
        })
    if name == inc.MARKET:
        return df.withColumns({
            "flag_queda_acentuada": threshold_flag(F.col("abnormal_return_1d") < -0.05),
            "aumento_volatilidade": rounded_delta(F.col("post_incident_volatility_30d"), F.col("pre_incident_volatility_30d"), 4),
        })
    fills, label = _incident_medians(lake, losers)
    types = dict(df.dtypes)
    df = df.withColumns({
        c: F.when(is_missing(F.col(c), types[c] in ("double", "float")), F.lit(m)).otherwise(F.col(c)).cast(types[c]) for c, m in fills.items() if m is not None
    })
    return silver.label_high_impact(silver.derive_incident_columns(df), label)


def silver_table(lake: DropLake, name: str) -> DataFrame:
    """A feed's Silver table, written anew only if the feed has changed."""
    return lake.table("silver", name, lambda: _silver(lake, name))


def refresh_silver(lake: DropLake) -> DataFrame:
    """Bring all Silver tables in line with the parts, each only if its feed has changed; returns the master.

    Changed tables are written whole, since a new median can change any row, but without a shuffle of whole rows.
    """
    lake.together(*[partial(silver_table, lake, name) for name in inc.FEEDS])
    silver.silver_master_ml(lake)
    return silver.silver_master(lake)


def incidents_with_origin(lake: DropLake) -> DataFrame:
    """Each incident of the master with the file and line of the row it was taken from, and its main measures."""
    origin = first_rows(lake, inc.INCIDENTS)[0].select(F.col(inc.KEY).alias("_key"), *ORDER)
    master = refresh_silver(lake)
    return master.join(origin, F.col(inc.KEY).eqNullSafe(F.col("_key"))).select(
        inc.KEY, *ORDER, *[F.col(c).cast("double") for c in ("downtime_hours", "data_compromised_records")], F.col(inc.LABEL).cast("int"),
        F.col("direct_loss_usd").cast("double"), F.col("abnormal_return_1d").cast("double"))
