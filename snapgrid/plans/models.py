"""Learned helpers for the analysts: rejection risk, monthly forecasts, rule suggestions,
facility peer groups and likely duplicate professionals.

Feature building is plain Spark aggregation and joins; fitting uses Spark
MLlib, which trains with distributed aggregates, so no step pulls the facts
to the driver. Only the few numbers that choose a method (a backtest's error
per candidate) reach it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapgrid.functions import normalize_person_name
from snapgrid.operators.joins import membership_flag, sized_broadcast
from snapgrid.operators.temporal import asof_join
from snapgrid.plans.anomalies import _median
from snapgrid.plans.facts import production_facts
from snapgrid.plans.views import first_rule_per_pair
from snapgrid.session import scratch_path
from snapgrid.sources.tables import SourceTables
from snapgrid.sources.warehouse import publish
from snapgrid.specs import CARE_LEVELS

# ---------------------------------------------------------------- rejection risk

TRAIN_BEFORE = dt.date(2025, 1, 1)
# Prior weight (in facts) of the smoothed rejection rates used as features.
SMOOTHING = 50.0
ENCODED_KEYS = {
    "proc": ["cod_proced"],
    "cbo": ["cod_cbo"],
    "cnes": ["cod_cnes"],
}
CATEGORICAL = ["rule_level", "natureza", "tipo_estabelecimento", "facility_level"]


def risk_features(production: DataFrame, rules: DataFrame, snapshots: DataFrame, aps_list: DataFrame) -> DataFrame:
    """Facts with label and raw features: rule values, list membership, as-of facility attributes."""
    facts = production_facts(production, ["qtd_apresentada"], by_month=True).withColumn(
        "label", (F.col("situacao") != "").cast("double"))
    rule = first_rule_per_pair(rules).select(
        "cod_proced", "cod_cbo", F.col("nivel_atencao").alias("rule_level"), "natureza", F.lit(1.0).alias("has_rule"))
    df = facts.join(sized_broadcast(rule), ["cod_proced", "cod_cbo"], "left")
    df = membership_flag(df, aps_list, "cod_cbo", "listed")
    df = df.join(
        asof_join(production.select("cod_cnes", "competencia").distinct(), snapshots, ["cod_cnes"], "competencia",
                  "competencia", {"tipo_estabelecimento": "tipo_estabelecimento", "nivel_atencao": "facility_level"}),
        ["cod_cnes", "competencia"], "left")
    return df.select(
        "source_file", "line_no", "cod_cnes", "competencia", "cod_proced", "cod_cbo", "label",
        F.log1p(F.greatest(F.col("qtd_apresentada"), F.lit(0))).alias("log_qty"),
        F.month("competencia").cast("double").alias("month_of_year"),
        F.coalesce("has_rule", F.lit(0.0)).alias("has_rule"),
        F.col("listed").cast("double").alias("listed"),
        *[F.coalesce(F.col(c), F.lit("<none>")).alias(c) for c in CATEGORICAL],
    )


def target_encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Smoothed training rejection rate per key set: (rejected + m * prior) / (facts + m). The tables
    are stored, so that Spark knows how small they are and need not shuffle the facts to join them."""
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    out = {}
    for name, keys in ENCODED_KEYS.items():
        rates = train.groupBy(*keys).agg(
            ((F.sum("label") + F.lit(SMOOTHING * prior)) / (F.count(F.lit(1)) + F.lit(SMOOTHING))).alias(f"te_{name}"))
        out[name] = publish(train.sparkSession, rates, f"rejection-rates-{name}")
    out["__prior"] = prior
    return out


def apply_encodings(df: DataFrame, enc: dict) -> DataFrame:
    for name, keys in ENCODED_KEYS.items():
        df = df.join(enc[name], keys, "left").withColumn(f"te_{name}", F.coalesce(f"te_{name}", F.lit(enc["__prior"])))
    return df


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    numeric = ["log_qty", "month_of_year", "has_rule", "listed"] + [f"te_{n}" for n in ENCODED_KEYS]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def rejection_risk_model(spark: SparkSession, production, rules, snapshots, aps_list,
                         model_path: str | None = None) -> DataFrame:
    """Train on facts before 2025-01-01, save the model, score the later facts."""
    feats = publish(spark, risk_features(production, rules, snapshots, aps_list), "rejection-risk-features")
    train = feats.where(F.col("competencia") < F.lit(TRAIN_BEFORE))
    score = feats.where(F.col("competencia") >= F.lit(TRAIN_BEFORE))
    enc = target_encodings(train)
    fitted = risk_pipeline().fit(apply_encodings(train, enc))
    path = model_path or scratch_path(spark, "rejection-risk-model")
    fitted.write().overwrite().save(f"{path}/pipeline")
    for name in ENCODED_KEYS:
        enc[name].write.mode("overwrite").parquet(f"{path}/encoding_{name}")
    scored = fitted.transform(apply_encodings(score, enc))
    return scored.select("source_file", "line_no", vector_to_array("probability")[1].alias("probability"))


# ---------------------------------------------------------------- monthly forecast

FIRST_TARGET = dt.date(2026, 7, 1)
HORIZON = 3
HISTORY = 12
CANDIDATES = ("naive", "mean3", "mean6", "mean12", "median12")


def _monthly(production: DataFrame) -> DataFrame:
    facts = production_facts(production, ["qtd_aprovada"])
    return facts.groupBy("cod_cnes", F.trunc("competencia", "month").alias("m")).agg(
        F.sum("qtd_aprovada").cast("double").alias("x"))


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def _candidates(monthly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Flat forecasts per facility from the 12 months before ``cutoff`` (missing months are 0)."""
    window = monthly.where((F.col("m") < F.lit(cutoff)) & (F.col("m") >= F.lit(_add_months(cutoff, -HISTORY))))
    since = lambda k: F.col("m") >= F.lit(_add_months(cutoff, -k))
    agg = window.groupBy("cod_cnes").agg(
        F.sum(F.when(F.col("m") == F.lit(_add_months(cutoff, -1)), F.col("x")).otherwise(0.0)).alias("naive"),
        (F.sum(F.when(since(3), F.col("x")).otherwise(0.0)) / 3).alias("mean3"),
        (F.sum(F.when(since(6), F.col("x")).otherwise(0.0)) / 6).alias("mean6"),
        (F.sum("x") / HISTORY).alias("mean12"),
        F.collect_list("x").alias("__xs"),
    )
    padded = F.sort_array(F.concat("__xs", F.array_repeat(F.lit(0.0), F.lit(HISTORY) - F.size("__xs"))))
    return agg.withColumn("median12", _median(padded)).drop("__xs")


def production_forecast(production: DataFrame) -> DataFrame:
    """Three-month forecasts per eligible facility; the method is the candidate with the
    smallest total error in a backtest on the last three months before the cutoff."""
    monthly = _monthly(production).checkpoint()
    first_hist = _add_months(FIRST_TARGET, -HISTORY)
    eligible = monthly.where((F.col("m") >= F.lit(first_hist)) & (F.col("m") < F.lit(FIRST_TARGET))) \
        .groupBy("cod_cnes").agg(F.countDistinct("m").alias("__n")).where(F.col("__n") == HISTORY).select("cod_cnes")
    back_cut = _add_months(FIRST_TARGET, -HORIZON)
    back = _candidates(monthly, back_cut).join(eligible, "cod_cnes")
    actual = monthly.where((F.col("m") >= F.lit(back_cut)) & (F.col("m") < F.lit(FIRST_TARGET)))
    months = [_add_months(back_cut, h) for h in range(HORIZON)]
    grid = eligible.select("cod_cnes", F.explode(F.array(*[F.lit(m) for m in months])).alias("m"))
    truth = grid.join(actual, ["cod_cnes", "m"], "left").withColumn("x", F.coalesce("x", F.lit(0.0)))
    errs = truth.join(back, "cod_cnes").agg(*[F.sum(F.abs(F.col(c) - F.col("x"))).alias(c) for c in CANDIDATES]).first()
    best = min(CANDIDATES, key=lambda c: (errs[c] if errs[c] is not None else float("inf"), CANDIDATES.index(c)))
    final = _candidates(monthly, FIRST_TARGET).join(eligible, "cod_cnes")
    targets = [_add_months(FIRST_TARGET, h) for h in range(HORIZON)]
    return final.select("cod_cnes", F.explode(F.array(*[F.lit(m) for m in targets])).alias("competencia"),
                        F.greatest(F.col(best), F.lit(0.0)).alias("forecast"))


# ---------------------------------------------------------------- rule suggestions

def rule_level_suggestion(production: DataFrame, rules: DataFrame) -> DataFrame:
    """For each unmapped (procedure, occupation) pair in production, the most common level
    among the procedure's other rules, else the occupation's, else all rules."""
    pairs = production_facts(production, []).where(F.col("cod_cbo").isNotNull()) \
        .groupBy("cod_proced", "cod_cbo").agg(F.count(F.lit(1)).alias("facts"))
    known = first_rule_per_pair(rules).where(F.col("nivel_atencao").isin(*CARE_LEVELS))
    unmapped = pairs.join(sized_broadcast(known.select("cod_proced", "cod_cbo")), ["cod_proced", "cod_cbo"], "left_anti")

    def mode(by: list[str], basis: str) -> DataFrame:
        counts = known.groupBy(*by, "nivel_atencao").agg(F.count(F.lit(1)).alias("__n"))
        w = Window.partitionBy(*by)
        ranked = counts.withColumn("__share", F.col("__n") / F.sum("__n").over(w)) \
            .withColumn("__r", F.row_number().over(w.orderBy(F.desc("__n"), "nivel_atencao")))
        return ranked.where("__r = 1").select(*by, F.col("nivel_atencao").alias(f"{basis}_level"),
                                              F.col("__share").alias(f"{basis}_support"))

    overall = known.groupBy("nivel_atencao").agg(F.count(F.lit(1)).alias("__n")) \
        .orderBy(F.desc("__n"), "nivel_atencao").first()
    df = unmapped.join(sized_broadcast(mode(["cod_proced"], "proc")), "cod_proced", "left") \
        .join(sized_broadcast(mode(["cod_cbo"], "cbo")), "cod_cbo", "left")
    fallback = F.lit(overall[0] if overall else None)
    return df.select(
        "cod_proced", "cod_cbo", "facts",
        F.coalesce("proc_level", "cbo_level", fallback).alias("suggested_level"),
        F.when(F.col("proc_level").isNotNull(), F.lit("procedure"))
         .when(F.col("cbo_level").isNotNull(), F.lit("occupation")).otherwise(F.lit("overall")).alias("basis"),
        F.coalesce("proc_support", "cbo_support").alias("support"),
    )


# ---------------------------------------------------------------- facility peer groups

def facility_procedure_clusters(production: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means peer groups of facilities by their share of facts per procedure group
    (the first two digits of the procedure code)."""
    facts = production_facts(production, []).withColumn("grp", F.substring("cod_proced", 1, 2))
    # Every step below reads these few counts, and none the production again.
    counts = publish(production.sparkSession, facts.groupBy("cod_cnes", "grp").agg(F.count(F.lit(1)).alias("__n")), "procedure-group-counts")
    groups = sorted(r[0] for r in counts.select("grp").distinct().collect())
    shares = counts.withColumn("__s", F.col("__n") / F.sum("__n").over(Window.partitionBy("cod_cnes")))
    wide = shares.groupBy("cod_cnes").pivot("grp", groups).agg(F.first("__s")).na.fill(0.0)
    totals = counts.groupBy("cod_cnes").agg(F.sum("__n").alias("facts"))
    cols = [f"`{g}`" for g in groups]
    feats = VectorAssembler(inputCols=[c.strip("`") for c in cols], outputCol="raw").transform(wide)
    feats = StandardScaler(inputCol="raw", outputCol="features").fit(feats).transform(feats)
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    clustered = model.transform(feats).join(totals, "cod_cnes")
    top = shares.withColumn("__r", F.row_number().over(Window.partitionBy("cod_cnes").orderBy(F.desc("__s"), "grp"))) \
        .where("__r = 1").select("cod_cnes", F.col("grp").alias("main_group"), F.col("__s").alias("main_group_share"))
    return clustered.join(top, "cod_cnes").select("cod_cnes", F.col("cluster").cast("int"), "facts",
                                                  "main_group", "main_group_share")


# ---------------------------------------------------------------- duplicate professionals

MAX_NAME_DISTANCE = 2


def similar_names(names: DataFrame) -> DataFrame:
    """(name, other, name_distance) for all different ``names`` within two edits, both ways round.

    Two such names become equal when up to two characters are removed from each. They meet in a
    join on these shortened forms, so only names that are nearly equal are compared. A name has hundreds
    of forms, which Spark's size estimates leave out, so the join is told not to broadcast them.
    """
    shorter = F.expr("""transform(sequence(1, length(name)), i -> transform(sequence(i, length(name)), j ->
        xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1)))))""")
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("name")), F.flatten(shorter)))
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = names.where("name <> ''").repartition(tasks, F.xxhash64("name")).select("name", F.explode(forms).alias("form"))
    met = keyed.join(keyed.select(F.col("name").alias("other"), "form").hint("merge"), "form").where("name < other").select("name", "other").distinct()
    near = met.withColumn("name_distance", F.levenshtein("name", "other")).where(F.col("name_distance") <= MAX_NAME_DISTANCE)
    return near.select("name", "other", "name_distance").union(near.select("other", "name", "name_distance"))


def duplicate_professional_matching(staff: DataFrame, across_facilities: bool = False) -> DataFrame:
    """Identifiers that likely belong to one person: records of one facility and occupation or,
    ``across_facilities``, of any, whose names are within two edits of each other.

    Each name is represented by its most frequent record. A record is linked to that of its own
    name and to those of all similar names that are more frequent. So all similar names are
    linked, and the rows don't grow with the pairs of people who share a name.
    """
    scope = [] if across_facilities else ["cod_cnes", "cod_cbo"]
    named = staff.select("cod_cnes", "cod_cbo", "cns", normalize_person_name("profissional_nome").alias("name"))
    records = named.groupBy("cod_cnes", "cod_cbo", "cns", "name").agg(F.count(F.lit(1)).alias("lines"))
    order = F.struct((-F.col("lines")).alias("neg"), "cns", "name", "cod_cnes", "cod_cbo")
    reps = records.where("cns is not null and name <> ''").groupBy(*scope, "name").agg(F.min(order).alias("__rep")).checkpoint()
    others = reps.select(*scope, F.col("name").alias("other"), F.col("__rep").alias("__other"))
    near = similar_names(reps.select("name").distinct()).join(reps, "name").join(others, [*scope, "other"]).where("__other < __rep")
    links = near.select(*scope, "name", F.col("__other").alias("__rep"), "name_distance").union(
        reps.select(*scope, "name", "__rep", F.lit(0).alias("name_distance")))
    return records.join(links, [*scope, "name"]).where(F.col("cns") != F.col("__rep.cns")).select(
        "cns", "name", F.col("__rep.cns").alias("matched_cns"), F.col("__rep.name").alias("matched_name"),
        "cod_cnes", "cod_cbo", "name_distance",
        F.when(F.col("name_distance") == 0, F.lit("same_name")).otherwise(F.lit("similar_name")).alias("reason"),
        F.col("__rep.cod_cnes").alias("matched_cnes"), F.col("__rep.cod_cbo").alias("matched_cbo"),
    )


def rejection_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return rejection_risk_model(spark, t.production, t.rules, t.snapshots, t.aps_list)


def production_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return production_forecast(SourceTables(spark, folder).production)


def rule_level_suggestion_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return rule_level_suggestion(t.production, t.rules)


def facility_procedure_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_procedure_clusters(SourceTables(spark, folder).production)


def duplicate_professional_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_professional_matching(SourceTables(spark, folder).staff, across_facilities=True)
