"""Probability that a loan is non-performing, learned from its terms, region and bank.

Loans with the same terms (amount and rate in steps, tenor, issue year) are one weighted
row to the fit, so its cost levels off as the book grows. Loans fall into folds by a hash of
their id, and each fold is scored by a model of the other folds: no loan's own outcome
has a part in its score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.rounding import nan_to_null

FOLDS = 2
GROUPS = ["Bank", "Loan_Type", "Region"]
TERMS = ["amount_step", "rate_step", "tenor", "issue_year"]
FLAGS = [f"no_{t}" for t in TERMS]
GROUP_SETS = [f"{g}_set" for g in GROUPS]


def _text(name: str) -> Column:
    # A mark before each text keeps a null apart from any text.
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("?"))


def loan_terms(loans: DataFrame) -> DataFrame:
    """Loans with the columns that the model reads. Missing and invalid terms are 0 and flagged."""
    amount, rate = nan_to_null(F.col("Amount")), nan_to_null(F.col("Interest_Rate"))
    terms = {
        "amount_step": F.round(F.log10(F.when((amount > 0) & (amount < 1e15), amount)) * 2) / 2,
        "rate_step": F.round(F.when(rate.between(0, 100), rate) * 2) / 2,
        "tenor": F.when(F.col("Tenor_Years").between(1, 100), F.col("Tenor_Years")).cast("double"),
        "issue_year": (F.year("Issue_Date") - 2000).cast("double"),
    }
    return loans.select(
        "Loan_Id",
        F.col("Bank"),
        F.when(F.col("Is_NPA").isin(0, 1), F.col("Is_NPA")).cast("double").alias("outcome"),
        F.pmod(F.xxhash64("Loan_Id"), F.lit(FOLDS)).cast("int").alias("fold"),
        *[_text(g).alias(f"{g}_text") for g in GROUPS],
        *[F.coalesce(c, F.lit(0.0)).alias(t) for t, c in terms.items()],
        *[c.isNull().cast("double").alias(f"no_{t}") for t, c in terms.items()],
    )


def fit_default_models(terms: DataFrame) -> tuple[PipelineModel | None, dict[int, PipelineModel]]:
    """A model of all known outcomes, and for each fold one of the other folds' outcomes.

    Without any known outcome there is no model.
    """
    reads = [f"{g}_text" for g in GROUPS] + TERMS + FLAGS
    cells = terms.where("outcome IS NOT NULL").groupBy("fold", "outcome", *reads).agg(F.count(F.lit(1)).cast("double").alias("loans"))
    # Every step of a fit reads all cells: few full partitions cost less than many small ones.
    cells = cells.hint("rebalance").persist()
    known = {row.fold for row in cells.select("fold").distinct().collect()}
    indexes = [f"{g}_index" for g in GROUPS]
    encode = Pipeline(
        stages=[
            StringIndexer(inputCols=reads[: len(GROUPS)], outputCols=indexes, stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=indexes, outputCols=GROUP_SETS, dropLast=False),
            VectorAssembler(inputCols=[*GROUP_SETS, *TERMS, *FLAGS], outputCol="features"),
        ]
    )
    # The slight penalty settles groups without a single bad loan.
    learn = LogisticRegression(labelCol="outcome", weightCol="loans", family="binomial", regParam=1e-6, tol=1e-7, maxIter=200)

    def fit(rows: DataFrame) -> PipelineModel:
        encoder = encode.fit(rows)
        return PipelineModel([*encoder.stages, learn.fit(encoder.transform(rows))])

    whole = fit(cells) if known else None
    folds = {k: fit(cells.where(F.col("fold") != k)) for k in range(FOLDS) if known - {k}}
    cells.unpersist()
    return whole, folds


def default_probability(terms: DataFrame, model: PipelineModel) -> DataFrame:
    """Loans of ``loan_terms`` with their probability ``PD``."""
    scored = model.transform(terms)
    return scored.select("Loan_Id", "Bank", F.get(vector_to_array("probability"), F.lit(1)).alias("PD"))


def score_by_fold(terms: DataFrame, models: dict[int, PipelineModel]) -> DataFrame:
    """Every loan's probability from the model that has not seen its fold.

    A fold that holds all known outcomes has no such model; its loans get the
    share of non-performing ones among the others, or null if there are none.
    """
    known = terms.agg(F.struct(F.sum("outcome").alias("bad"), F.count("outcome").alias("n"))).scalar()
    own = F.col("outcome")
    others = F.try_divide(known.getField("bad") - F.coalesce(own, F.lit(0.0)), known.getField("n") - own.isNotNull().cast("int"))
    rest = terms.where(~F.col("fold").isin(list(models))).select("Loan_Id", "Bank", others.alias("PD"))
    for fold, model in models.items():
        rest = rest.union(default_probability(terms.where(F.col("fold") == fold), model))
    return rest
