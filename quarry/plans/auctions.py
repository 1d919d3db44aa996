"""Property auction jobs: ingest, profile, split, permit activity, neighbourhood and spatial features.

Inputs: ``auctions`` (closed land-bank sales, price as money text, purchaser type as the
label) and ``permits`` (building permits by parcel). A clean sale has label 1 for an
investor and 0 for a homebuyer, every modelling field present, and is unique by
(parcelid, closingdate).
"""

from __future__ import annotations

import zlib
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import money
from quarry.operators.neighbors import radius_counts
from quarry.operators.profile import column_profile
from quarry.operators.sampling import seeded_rank, stratified_split
from quarry.session import read_table, run_folder, write_and_reload
from quarry.sources.auctions import (AUCTION_MODEL_COLUMNS, AUCTION_SCHEMA, clean_auctions, conform,
                                     split_rejects, typed_auctions)

RADII = [0.1, 0.2, 0.5]
RATE_BOUNDS = [0.0, 0.1, 0.25, 0.33, 0.45, 0.75]
UNSEEN_NBIN = 3
HOME_CITY, HOME_STATE = "LAKEPORT", "OH"


def _auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auctions")


def _permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "permits")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_auctions(_auctions(spark, data_dir))


def clean_stored(spark: SparkSession, data_dir: str, job: str = "clean_auctions") -> DataFrame:
    """Clean sales written once as a table, for jobs that read them in several branches of one plan."""
    return write_and_reload(clean(spark, data_dir), f"{run_folder(spark, job)}/clean")


def p_bin(price) -> F.Column:
    """Right-closed price bands: 0 up to 5,000, 1 up to 20,000, 2 above."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p <= 5000, 0).when(p <= 20000, 1).otherwise(2).cast("int")


def rate_bin(rate) -> F.Column:
    """Last index whose bound is strictly below the rate, else 0."""
    r = F.col(rate) if isinstance(rate, str) else rate
    below = sum((F.when(r > F.lit(b), 1).otherwise(0) for b in RATE_BOUNDS), F.lit(0))
    return F.greatest(below - 1, F.lit(0)).cast("int")


# --- ingest and profiling ---------------------------------------------------------------

def auction_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declared schema, NOT NULL address/parcelid/price and a parseable price; rejects kept with a reason."""
    out = out_dir or run_folder(spark, "auction_ingest")
    declared = conform(_auctions(spark, data_dir), AUCTION_SCHEMA)
    accepted, rejects = split_rejects(declared)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_and_reload(typed_auctions(accepted), f"{out}/auctions").select(*AUCTION_MODEL_COLUMNS)


def auction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, non-null, distinct non-null values, min and max as text."""
    return column_profile(_auctions(spark, data_dir))


def auction_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with no null in any column, values as given (the modelling input)."""
    a = _auctions(spark, data_dir)
    return a.na.drop(how="any").select("address", "parcelid", "price", "closingdate", "purchasertype",
                                       "neighborhood")


def auction_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean sales with ``is_train``: an exact seeded 80/20 split within each purchaser class."""
    s = stratified_split(clean(spark, data_dir), "label", ["parcelid", "closingdate"], 0.2, seed)
    return s.select("parcelid", "closingdate", "label", "is_train")


def purchaser_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of purchaser types in the raw sales ('raw') and the clean sales ('clean')."""
    def shares(df: DataFrame, scope: str) -> DataFrame:
        counts = df.groupBy("purchasertype").agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n").over(Window.partitionBy())
        return counts.select(F.lit(scope).alias("scope"), "purchasertype", "n",
                             (F.col("n") / total).alias("share"))
    return shares(_auctions(spark, data_dir), "raw").unionByName(shares(clean(spark, data_dir), "clean"))


def purchaser_mix_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each class in each $5,000 price band and in each council district."""
    c = clean(spark, data_dir)
    dims = c.select("label", F.explode(F.array(
        F.struct(F.lit("band").alias("dim"), F.floor(F.col("price") / 5000).cast("int").alias("value")),
        F.struct(F.lit("district").alias("dim"), F.col("councildistrict").cast("int").alias("value")))).alias("d"))
    counts = dims.groupBy("d.dim", "d.value", "label").agg(F.count(F.lit(1)).alias("n"))
    per_label = F.sum("n").over(Window.partitionBy("dim", "label"))
    return counts.select("dim", "value", "label", "n", (F.col("n") / per_label).alias("share"))


# --- permits ------------------------------------------------------------------------------

def auction_permit_join(spark: SparkSession, data_dir: str, after: str = "2014-06-01") -> DataFrame:
    """One row per (auction row, permit) of the same parcel issued after ``after``."""
    a = _auctions(spark, data_dir).select("parcelid")
    p = _permits(spark, data_dir).where(F.col("dateissued") > F.lit(after).cast("date"))
    return a.join(p, "parcelid").select("parcelid", "permitnumber", "dateissued", "estimatedcost",
                                        "parcelsize", "bldpermittype", "bldtypeuse", "owner_city")


def _permit_activity(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Per sale (parcelid, closingdate): permits issued less than ``window_days`` before closing or later.

    Permits are first summed per (parcel, issue date), so the parcel join pairs sales with
    issue dates rather than with individual permits.
    """
    sales = (_auctions(spark, data_dir).where(F.col("closingdate").isNotNull())
             .select("parcelid", "closingdate").distinct())
    p = _permits(spark, data_dir).where(F.col("dateissued").isNotNull())
    by_day = p.groupBy("parcelid", "dateissued").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("owner_city") == HOME_CITY).alias("_city"),
        F.count_if(F.col("owner_state") == HOME_STATE).alias("_state"),
        F.sum(money("estimatedcost", 18, 2)).alias("_cost"))
    pairs = sales.join(by_day, "parcelid").where(
        F.datediff(F.col("closingdate"), F.col("dateissued")) < window_days)
    agg = pairs.groupBy("parcelid", "closingdate").agg(
        F.sum("_n").alias("n_permits"), F.sum("_city").alias("n_local_city"),
        F.sum("_state").alias("n_local_state"), F.sum("_cost").alias("total_cost"))
    out = sales.join(agg, ["parcelid", "closingdate"], "left")
    return out.select("parcelid", "closingdate",
                      F.coalesce("n_permits", F.lit(0)).cast("bigint").alias("n_permits"),
                      F.coalesce("n_local_city", F.lit(0)).cast("bigint").alias("n_local_city"),
                      F.coalesce("n_local_state", F.lit(0)).cast("bigint").alias("n_local_state"),
                      F.coalesce("total_cost", F.lit(0)).cast("decimal(18,2)").alias("total_cost"))


def permit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale, permits of its parcel issued less than 30 days before closing or any time after."""
    return _permit_activity(spark, data_dir).select("parcelid", "closingdate", "n_permits")


def permit_owner_flags(spark: SparkSession, data_dir: str, home_city: str = HOME_CITY,
                       home_state: str = HOME_STATE) -> DataFrame:
    """0/1 flags: owner city and owner state equal the home city/state exactly (null gives 0)."""
    p = _permits(spark, data_dir)
    return p.select("permitnumber",
                    F.when(F.col("owner_city") == home_city, 1).otherwise(0).alias("oc_bin"),
                    F.when(F.col("owner_state") == home_state, 1).otherwise(0).alias("os_bin"))


def auction_permit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale: recent permit count, locally owned counts and summed estimated cost (zeros if none)."""
    return _permit_activity(spark, data_dir)


# --- price and place ------------------------------------------------------------------------

def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (parcelid, closingdate, price) with a parsed price and its right-closed band."""
    a = _auctions(spark, data_dir).select("parcelid", "closingdate", money("price").alias("price"))
    return a.where(F.col("price").isNotNull()).distinct().withColumn("p_bin", p_bin("price"))


def auctions_in_box(spark: SparkSession, data_dir: str, lat0: str = "42.38", lng0: str = "-83.10",
                    half_lat: str = "0.015", half_lng: str = "0.02") -> DataFrame:
    """Sales strictly inside the box round (lat0, lng0), compared as exact decimals (pushed to the scan)."""
    la, lo = Decimal(lat0), Decimal(lng0)
    hla, hlo = Decimal(half_lat), Decimal(half_lng)
    a = _auctions(spark, data_dir)
    box = ((F.col("latitude") > F.lit(la - hla)) & (F.col("latitude") < F.lit(la + hla))
           & (F.col("longitude") > F.lit(lo - hlo)) & (F.col("longitude") < F.lit(lo + hlo)))
    return a.where(box).select("parcelid", "address", "purchasertype", "latitude", "longitude")


def auction_radius_neighbors(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Per clean sale: how many clean sales of another parcel lie closer than ``threshold`` miles."""
    c = clean_stored(spark, data_dir)
    r = radius_counts(c, c, [threshold])
    return r.select("parcelid", "closingdate", F.col("thr_0").alias("any_within"),
                    F.col("tcount_0").alias("n_within"), F.col("ip_0").alias("n_investor"))


def multi_radius_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts within 0.1, 0.2 and 0.5 miles, overall and investor-only, against all clean sales."""
    c = clean_stored(spark, data_dir)
    return radius_counts(c, c, RADII)


def sale_renovation_followup(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Per purchaser type: sales followed by permits, median days to the first one, permits and their cost.

    A permit belongs to the last sale of its parcel closed less than ``window_days`` after its
    issue. Sales and permits are first brought to one row per parcel and day, so the
    window that finds the sale sorts days, however many permits a parcel has.
    """
    sales = _auctions(spark, data_dir).where(F.col("closingdate").isNotNull()).groupBy("parcelid", "closingdate").agg(
        F.min("purchasertype").alias("purchasertype"))
    permits = _permits(spark, data_dir).where(F.col("dateissued").isNotNull() & F.col("parcelid").isNotNull()).groupBy(
        "parcelid", "dateissued").agg(F.count(F.lit(1)).alias("_n"), F.sum(money("estimatedcost", 18, 2)).alias("_cost"))
    events = permits.withColumn("_day", F.date_add("dateissued", window_days)).unionByName(
        sales.where(F.col("parcelid").isNotNull()).select("parcelid", "closingdate", F.col("closingdate").alias("_day")),
        allowMissingColumns=True)
    earlier = Window.partitionBy("parcelid").orderBy("_day", F.col("closingdate").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    owned = events.withColumn("closingdate", F.last("closingdate", ignorenulls=True).over(earlier)).where(
        F.col("dateissued").isNotNull() & F.col("closingdate").isNotNull())
    per_sale = owned.groupBy("parcelid", "closingdate").agg(
        F.min("dateissued").alias("_first"), F.sum("_n").alias("_n"), F.sum("_cost").alias("_cost"))
    return sales.join(per_sale, ["parcelid", "closingdate"], "left").groupBy("purchasertype").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("_first").alias("n_followed"),
        F.percentile(F.datediff("_first", "closingdate"), 0.5).alias("median_days"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_permits"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast("decimal(18,2)").alias("total_cost"))


# --- neighbourhoods -----------------------------------------------------------------------------

def neighborhood_investor_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales and investor share per neighbourhood."""
    return clean(spark, data_dir).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"))


def fit_rate_bins(fit_rows: DataFrame) -> DataFrame:
    """Fitted state: neighbourhood -> rate bin (one row per neighbourhood seen in fitting)."""
    return fit_rows.groupBy("neighborhood").agg(F.avg("label").alias("rate")).select(
        "neighborhood", "rate", rate_bin("rate").alias("nbin"))


def apply_rate_bins(rows: DataFrame, bins: DataFrame) -> DataFrame:
    """Attach ``nbin``; neighbourhoods unseen in fitting get the middle bin 3."""
    return rows.join(bins.select("neighborhood", "nbin"), "neighborhood", "left").withColumn(
        "nbin", F.coalesce(F.col("nbin"), F.lit(UNSEEN_NBIN)).cast("int"))


def neighborhood_rate_bins(spark: SparkSession, data_dir: str, cutoff: str = "2022-12-31") -> DataFrame:
    """Rate bins fitted on sales closed by ``cutoff`` and applied to every clean sale."""
    c = clean(spark, data_dir)
    bins = fit_rate_bins(c.where(F.col("closingdate") <= F.lit(cutoff).cast("date")))
    return apply_rate_bins(c, bins).select("parcelid", "closingdate", "neighborhood", "nbin")


def neighborhood_frequency_coverage(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Neighbourhoods and sales with frequency >= n, < n and = n, and their investor share."""
    freq = clean(spark, data_dir).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("f"), F.sum("label").alias("pos"))
    bands = freq.select("f", "pos", F.explode(F.array(
        F.when(F.col("f") >= n, F.lit("ge")).otherwise(F.lit("lt")),
        F.when(F.col("f") == n, F.lit("eq")))).alias("band")).where(F.col("band").isNotNull())
    got = bands.groupBy("band").agg(F.count(F.lit(1)).alias("categories"), F.sum("f").alias("rows"),
                                    (F.sum("pos") / F.sum("f")).alias("investor_share"))
    all_bands = spark.createDataFrame([("ge",), ("lt",), ("eq",)], "band string")
    return all_bands.join(got, "band", "left").select(
        "band", F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "investor_share")


def neighborhood_rate_null_band(spark: SparkSession, data_dir: str, draws: int = 200,
                                seed: int = 42) -> DataFrame:
    """Each neighbourhood's investor rate against the chance band p +/- 2 sqrt(p(1-p)/n).

    ``perm_rate`` is the mean investor share of ``draws`` seeded random samples of n clean
    sales drawn without replacement. The number of investors in such a sample is
    hypergeometric, so it is drawn from the three counts and no sale is copied.
    """
    c = clean_stored(spark, data_dir)
    rates = c.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"))
    sales, investors = c.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    p = investors / max(sales, 1)

    def draw(batches):
        for pdf in batches:
            shares = [np.random.default_rng([seed, zlib.crc32(name.encode())])
                      .hypergeometric(investors, sales - investors, n, draws).mean() / n
                      for name, n in zip(pdf["neighborhood"], pdf["n"])]
            yield pdf.assign(perm_rate=np.array(shares, dtype=float))
    drawn = rates.mapInPandas(draw, "neighborhood string, n bigint, rate double, perm_rate double")
    band = F.lit(2.0) * F.sqrt(F.lit(p * (1 - p)) / F.col("n"))
    return drawn.select("neighborhood", "n", "rate", (F.lit(p) - band).alias("low"), (F.lit(p) + band).alias("high"),
                        ((F.col("rate") < F.lit(p) - band) | (F.col("rate") > F.lit(p) + band)).alias("outside"),
                        "perm_rate")


# --- feature table ------------------------------------------------------------------------------

FEATURE_COLUMNS = ["parcelid", "closingdate", "label", "is_train", "price", "councildistrict", "nbin",
                   "p_bin", "thr_0", "tcount_0", "ip_0", "thr_1", "tcount_1", "ip_1", "thr_2",
                   "tcount_2", "ip_2"]


def build_feature_table(spark: SparkSession, data_dir: str, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Labelled features with every fitted part (bins, neighbour points) learnt from train rows only."""
    out = out_dir or run_folder(spark, "auction_feature_table")
    c = clean(spark, data_dir)
    split = stratified_split(c, "label", ["parcelid", "closingdate"], 0.2, seed)
    split = write_and_reload(split, f"{out}/split")
    train = split.where("is_train")
    bins = write_and_reload(fit_rate_bins(train), f"{out}/fitted_rate_bins")
    write_and_reload(train.select("parcelid", "label", "latitude", "longitude"), f"{out}/train_points")
    near = radius_counts(split, train, RADII)
    feats = (apply_rate_bins(split, bins).join(near, ["parcelid", "closingdate"])
             .withColumn("p_bin", p_bin("price")))
    return write_and_reload(feats.select(*FEATURE_COLUMNS), f"{out}/features")


def auction_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table for purchaser models (split, neighbour counts, rate and price bins)."""
    return build_feature_table(spark, data_dir)


Z_COLUMNS = ["tcount_0", "tcount_1", "tcount_2", "ip_0", "ip_1", "ip_2", "price"]


def zscore(df: DataFrame, cols: list[str], fit_filter: str = "is_train") -> DataFrame:
    """Z-scores with the fitting rows' mean and population std (a zero std gives 0)."""
    stats = df.where(fit_filter).agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"z_{c}", z)
    return out


def auction_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven z-scored features (neighbour counts and price) per feature-table row, as an array."""
    f = zscore(build_feature_table(spark, data_dir), Z_COLUMNS)
    return f.select("parcelid", "closingdate", F.array(*[F.col(f"z_{c}") for c in Z_COLUMNS]).alias("z"))


def class_scores(df: DataFrame, label: str, pred: str, group_cols: list[str]) -> DataFrame:
    """Confusion counts of class 1 and accuracy, precision, recall, F1, specificity per group.

    A zero denominator gives 0.
    """
    y, p = F.col(label), F.col(pred)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    prec = ratio(tp, tp + fp)
    rec = ratio(tp, tp + fn)
    return agg.select(*group_cols, "n", "tp", "fp", "tn", "fn",
                      ratio(tp + tn, F.col("n")).alias("accuracy"), prec.alias("precision"),
                      rec.alias("recall"), ratio(2 * prec * rec, prec + rec).alias("f1"),
                      ratio(tn, tn + fp).alias("specificity"))


def purchaser_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of always predicting 'investor' on train and test: the bar models must beat."""
    f = build_feature_table(spark, data_dir).withColumn(
        "split", F.when(F.col("is_train"), "train").otherwise("test")).withColumn("pred", F.lit(1))
    s = class_scores(f, "label", "pred", ["split"])
    return s.select("split", "n", (F.col("tp") + F.col("fn")).alias("positives"),
                    "accuracy", "precision", "recall", "f1", "specificity")


# --- reference SQL (DuckDB dialect, tables as views named like the inputs) ------------------

PERMIT_OWNER_FLAGS_SQL = """
SELECT permitnumber,
       CASE WHEN owner_city = 'LAKEPORT' THEN 1 ELSE 0 END AS oc_bin,
       CASE WHEN owner_state = 'OH' THEN 1 ELSE 0 END AS os_bin
FROM permits
"""

PRICE_BINS_SQL = """
WITH p AS (
  SELECT parcelid, closingdate,
         TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(14,2)) AS price
  FROM auctions)
SELECT DISTINCT parcelid, closingdate, price,
       CASE WHEN price <= 5000 THEN 0 WHEN price <= 20000 THEN 1 ELSE 2 END AS p_bin
FROM p WHERE price IS NOT NULL
"""

AUCTIONS_IN_BOX_SQL = """
SELECT parcelid, address, purchasertype, latitude, longitude
FROM auctions
WHERE latitude > 42.365 AND latitude < 42.395 AND longitude > -83.12 AND longitude < -83.08
"""

PERMIT_COUNTS_SQL = """
WITH sales AS (SELECT DISTINCT parcelid, closingdate FROM auctions WHERE closingdate IS NOT NULL)
SELECT s.parcelid, s.closingdate,
       CAST(count(p.permitnumber) AS BIGINT) AS n_permits
FROM sales s LEFT JOIN permits p
  ON p.parcelid = s.parcelid AND p.dateissued IS NOT NULL
 AND date_diff('day', p.dateissued, s.closingdate) < 30
GROUP BY s.parcelid, s.closingdate
"""


CLEAN_AUCTIONS_CTE = """
WITH typed AS (
  SELECT parcelid, address, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(14,2)) AS price,
         closingdate, purchasertype, councildistrict, neighborhood,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
         CASE WHEN purchasertype = 'Investor' THEN 1 ELSE 0 END AS label
  FROM auctions WHERE purchasertype IN ('Investor', 'Homebuyer')),
ok AS (
  SELECT * FROM typed
  WHERE parcelid IS NOT NULL AND address IS NOT NULL AND price IS NOT NULL AND closingdate IS NOT NULL
    AND councildistrict IS NOT NULL AND neighborhood IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parcelid, closingdate
        ORDER BY address, price, label, councildistrict, neighborhood, latitude, longitude, purchasertype) AS rn
  FROM ok),
clean AS (SELECT * FROM ranked WHERE rn = 1)
"""

AUCTION_COMPLETE_ROWS_SQL = """
SELECT address, parcelid, price, closingdate, purchasertype, neighborhood
FROM auctions
WHERE address IS NOT NULL AND parcelid IS NOT NULL AND price IS NOT NULL AND closingdate IS NOT NULL
  AND salestatus IS NOT NULL AND buyerstatus IS NOT NULL AND purchasertype IS NOT NULL AND program IS NOT NULL
  AND councildistrict IS NOT NULL AND neighborhood IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND location IS NOT NULL
"""

AUCTION_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count({c}) AS BIGINT) AS non_null,
       CAST(count(DISTINCT {c}) AS BIGINT) AS "distinct", CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value FROM auctions"""
    for c in ["address", "parcelid", "price", "closingdate", "salestatus", "buyerstatus", "purchasertype",
              "program", "councildistrict", "neighborhood", "latitude", "longitude", "location"])

PURCHASER_CLASS_BALANCE_SQL = CLEAN_AUCTIONS_CTE + """
SELECT 'raw' AS scope, purchasertype, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM auctions) AS share
FROM auctions GROUP BY purchasertype
UNION ALL
SELECT 'clean', purchasertype, CAST(count(*) AS BIGINT), count(*) / (SELECT count(*) FROM clean)
FROM clean GROUP BY purchasertype
"""

PURCHASER_MIX_BY_PRICE_BAND_SQL = CLEAN_AUCTIONS_CTE + """
, dims AS (
  SELECT 'band' AS dim, CAST(floor(price / 5000) AS INTEGER) AS value, label FROM clean
  UNION ALL SELECT 'district', CAST(councildistrict AS INTEGER), label FROM clean),
c AS (SELECT dim, value, label, count(*) AS n FROM dims GROUP BY dim, value, label)
SELECT dim, value, label, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY dim, label) AS share FROM c
"""

AUCTION_PERMIT_JOIN_SQL = """
SELECT p.parcelid, p.permitnumber, p.dateissued, p.estimatedcost, p.parcelsize, p.bldpermittype, p.bldtypeuse,
       p.owner_city
FROM auctions a JOIN permits p ON p.parcelid = a.parcelid
WHERE p.dateissued > DATE '2014-06-01'
"""

AUCTION_PERMIT_FEATURES_SQL = """
WITH sales AS (SELECT DISTINCT parcelid, closingdate FROM auctions WHERE closingdate IS NOT NULL),
m AS (
  SELECT s.parcelid, s.closingdate, p.permitnumber, p.owner_city, p.owner_state,
         TRY_CAST(replace(replace(p.estimatedcost, '$', ''), ',', '') AS DECIMAL(18,2)) AS cost
  FROM sales s JOIN permits p ON p.parcelid = s.parcelid AND p.dateissued IS NOT NULL
   AND date_diff('day', p.dateissued, s.closingdate) < 30)
SELECT s.parcelid, s.closingdate,
       CAST(count(m.permitnumber) AS BIGINT) AS n_permits,
       CAST(count(*) FILTER (WHERE m.owner_city = 'LAKEPORT') AS BIGINT) AS n_local_city,
       CAST(count(*) FILTER (WHERE m.owner_state = 'OH') AS BIGINT) AS n_local_state,
       CAST(coalesce(sum(m.cost), 0) AS DECIMAL(18,2)) AS total_cost
FROM sales s LEFT JOIN m ON m.parcelid = s.parcelid AND m.closingdate = s.closingdate
GROUP BY s.parcelid, s.closingdate
"""

NEIGHBORHOOD_FREQUENCY_COVERAGE_SQL = CLEAN_AUCTIONS_CTE + """
, f AS (SELECT neighborhood, count(*) AS f, sum(label) AS pos FROM clean GROUP BY neighborhood),
b AS (
  SELECT CASE WHEN f >= 10 THEN 'ge' ELSE 'lt' END AS band, f, pos FROM f
  UNION ALL SELECT 'eq', f, pos FROM f WHERE f = 10),
g AS (SELECT band, count(*) AS categories, sum(f) AS rows, sum(pos) / sum(f) AS investor_share FROM b GROUP BY band)
SELECT x.band, CAST(coalesce(g.categories, 0) AS BIGINT) AS categories, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows,
       g.investor_share
FROM (VALUES ('ge'), ('lt'), ('eq')) x(band) LEFT JOIN g ON g.band = x.band
"""

NEIGHBORHOOD_RATE_BINS_SQL = CLEAN_AUCTIONS_CTE + """
, rates AS (SELECT neighborhood, avg(label) AS rate FROM clean WHERE closingdate <= DATE '2022-12-31'
            GROUP BY neighborhood),
bins AS (SELECT neighborhood,
                greatest((rate > 0)::INT + (rate > 0.1)::INT + (rate > 0.25)::INT + (rate > 0.33)::INT
                         + (rate > 0.45)::INT + (rate > 0.75)::INT - 1, 0) AS nbin FROM rates)
SELECT c.parcelid, c.closingdate, c.neighborhood, CAST(coalesce(b.nbin, 3) AS INTEGER) AS nbin
FROM clean c LEFT JOIN bins b ON b.neighborhood = c.neighborhood
"""

NEIGHBORHOOD_INVESTOR_RATE_SQL = CLEAN_AUCTIONS_CTE + """
SELECT neighborhood, CAST(count(*) AS BIGINT) AS n, avg(label) AS rate FROM clean GROUP BY neighborhood
"""

SALE_RENOVATION_FOLLOWUP_SQL = """
WITH sales AS (
  SELECT parcelid, closingdate, min(purchasertype) AS purchasertype
  FROM auctions WHERE closingdate IS NOT NULL GROUP BY parcelid, closingdate),
permit AS (
  SELECT row_number() OVER () AS k, parcelid, dateissued,
         try_cast(replace(replace(estimatedcost, '$', ''), ',', '') AS decimal(18,2)) AS cost
  FROM permits WHERE dateissued IS NOT NULL),
owned AS (
  SELECT p.k, any_value(p.parcelid) AS parcelid, any_value(p.dateissued) AS dateissued, any_value(p.cost) AS cost,
         max(s.closingdate) AS closingdate
  FROM permit p JOIN sales s ON s.parcelid = p.parcelid AND s.closingdate - p.dateissued < 30 GROUP BY p.k),
per_sale AS (
  SELECT parcelid, closingdate, min(dateissued) AS first, count(*) AS n, sum(cost) AS cost
  FROM owned GROUP BY parcelid, closingdate)
SELECT purchasertype, count(*) AS n_sales, count(first) AS n_followed,
       median(first - s.closingdate)::double AS median_days, coalesce(sum(n), 0)::bigint AS n_permits,
       coalesce(sum(cost), 0)::decimal(18,2) AS total_cost
FROM sales s LEFT JOIN per_sale p ON s.parcelid = p.parcelid AND s.closingdate = p.closingdate
GROUP BY purchasertype
"""
