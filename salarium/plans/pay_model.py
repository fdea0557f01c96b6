"""What a job should pay, and what drives its pay: additive effects on the logarithm of salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.operators.basic import drop_nulls
from salarium.operators.effects import fit_effects

PROFILE = ["WorkYear", "ExperienceLevelName", "EmploymentTypeName", "JobTitle", "EmployeeResidence", "RemoteRatio", "CompanyLocation", "CompanySize"]
#: The attribute with an open list of values; the others hold codes.
TITLE = "JobTitle"
CODED = [c for c in PROFILE if c != TITLE]


def predict_salary(clean: DataFrame, folds: int = 5, ridge: float = 5.0) -> DataFrame:
    """Every record with a salary, and the salary that others with its profile lead to expect.

    Records are dealt into ``folds`` by profile and salary, so equal records
    share a fold, and each is predicted by the model of all other folds.  The
    logarithm is fitted: the prediction is a typical salary, which a few very
    high ones don't move.  A value that no other fold has adds nothing.
    """
    rows = drop_nulls(clean, ["SalaryInUSD"]).select(*PROFILE, "SalaryInUSD")
    fold = F.pmod(F.xxhash64(*PROFILE, "SalaryInUSD"), F.lit(folds)).cast("int")
    model = fit_effects(rows.withColumn("_log", F.log(F.greatest("SalaryInUSD", F.lit(1)))), "_log", CODED, TITLE, fold, folds, ridge)
    titles = model.wide.select(F.col("value").alias("_title"), F.col("effects").alias("_effects"))
    return (rows.join(titles, F.col(TITLE).eqNullSafe(F.col("_title")), "left")
            .select(*PROFILE, "SalaryInUSD", F.exp(model.predict(fold, F.col("_effects"))).alias("PredictedSalary")))


def salary_drivers(clean: DataFrame) -> DataFrame:
    """By how many percent each attribute value changes pay against the attribute's most frequent value, all else equal.

    NULL where the records can't tell, as for a title that only one country
    has if that country has no other title.
    """
    rows = clean.where("SalaryInUSD > 0").withColumn("_log", F.log("SalaryInUSD"))
    model = fit_effects(rows, "_log", CODED, TITLE)
    schema = "Attribute string, Value string, Records long, effect double, free array<double>"
    small = [(name, value, n, float(effect), free.tolist())
             for (name, value), n, effect, free in zip(model.values, model.counts, model.small[0], model.free)]
    effects = rows.sparkSession.createDataFrame(small, schema).union(
        model.wide.select(F.lit(TITLE), "value", "records", F.get("effects", F.lit(0)), "free"))
    first = F.min_by(F.struct("effect", "free"), F.struct(-F.col("Records"), F.col("Value").isNull(), "Value"))
    baseline = effects.groupBy("Attribute").agg(first.alias("base"))
    apart = F.exists(F.zip_with("free", "base.free", lambda a, b: F.abs(a - b)), lambda x: x > 1e-6)
    return (effects.join(F.broadcast(baseline), "Attribute")  # one row for each of eight attributes
            .select("Attribute", "Value", "Records", F.when(~apart, 100 * (F.exp(F.col("effect") - F.col("base.effect")) - 1)).alias("PayDifferencePercent")))
