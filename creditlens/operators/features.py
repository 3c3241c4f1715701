"""The flat feature table: one row per applicant, 36 model features.

Application columns are projected row by row; the three credit
histories are reduced to one row per applicant *before* they are joined,
so each join is one-to-one on ``SK_ID_CURR``.  Aggregations keep Spark's
partial (map-side) phase, so an applicant that owns a large share of the
history rows is reduced inside every task before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditlens.functions import features as fx
from creditlens.sources.tables import select_columns

KEY = "SK_ID_CURR"
LABEL = "TARGET"
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
HISTORY_PREFIXES = ("bureau_", "prev_", "install_")

APPLICATION_INPUT_COLUMNS = [
    KEY, LABEL, "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_EDUCATION_TYPE",
    "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "REGION_POPULATION_RELATIVE", "REGION_RATING_CLIENT",
    *EXT_SOURCES, "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_6", "FLAG_MOBIL", "FLAG_WORK_PHONE",
]
BUREAU_INPUT_COLUMNS = [KEY, "SK_ID_BUREAU", "CREDIT_ACTIVE", "AMT_CREDIT_SUM",
                        "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE"]
PREVIOUS_INPUT_COLUMNS = [KEY, "NAME_CONTRACT_STATUS"]

# The 36 model features, in the order models read them.
MODEL_FEATURES = [
    "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE",
    "credit_income_ratio", "annuity_income_ratio", "credit_goods_ratio",
    "age_years", "years_employed", "is_unemployed",
    "REGION_POPULATION_RELATIVE", "REGION_RATING_CLIENT",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "ext_source_mean", "ext_source_nulls",
    "is_cash_loan", "is_male", "education_encoded",
    "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_6", "FLAG_MOBIL", "FLAG_WORK_PHONE",
    "bureau_loan_count", "bureau_active_loans", "bureau_total_credit", "bureau_total_debt",
    "bureau_overdue_count",
    "prev_app_count", "prev_approved", "prev_refused", "prev_approval_rate",
    "install_count", "install_late_count", "install_avg_delay_days",
]
APPLICATION_FEATURES = MODEL_FEATURES[:24]
BUREAU_FEATURES = MODEL_FEATURES[24:29]
PREVIOUS_FEATURES = MODEL_FEATURES[29:33]
INSTALLMENT_FEATURES = MODEL_FEATURES[33:36]


def _app(app: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return select_columns(app, [*APPLICATION_INPUT_COLUMNS, *keep])


def affordability_ratios(app: DataFrame) -> DataFrame:
    """Credit and annuity over income, credit over goods price (NULL on 0 or NULL divisor)."""
    a = _app(app)
    return a.select(
        KEY,
        fx.safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_income_ratio"),
        fx.safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("annuity_income_ratio"),
        fx.safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("credit_goods_ratio"),
    )


def tenure_features(app: DataFrame) -> DataFrame:
    """Age and years employed in years; ``is_unemployed`` when DAYS_EMPLOYED > 0.

    The 365243 placeholder is kept as it is: it flags unemployment and
    gives a large negative ``years_employed``.
    """
    a = _app(app)
    return a.select(
        KEY,
        fx.days_to_years("DAYS_BIRTH").alias("age_years"),
        fx.days_to_years("DAYS_EMPLOYED").alias("years_employed"),
        fx.positive_flag("DAYS_EMPLOYED").alias("is_unemployed"),
    )


def external_score_features(app: DataFrame) -> DataFrame:
    """Mean of the three external scores (missing as 0, always over 3) and their NULL count."""
    a = _app(app)
    return a.select(
        KEY,
        fx.mean_with_missing_as_zero(EXT_SOURCES).alias("ext_source_mean"),
        fx.null_count(EXT_SOURCES).alias("ext_source_nulls"),
    )


def encode_categories(app: DataFrame) -> DataFrame:
    """Fixed codes for contract type, gender and education; exact text matching."""
    a = _app(app)
    return a.select(
        KEY,
        fx.exact_flag("NAME_CONTRACT_TYPE", fx.CASH_LOAN_TEXT).alias("is_cash_loan"),
        fx.exact_flag("CODE_GENDER", fx.MALE_TEXT).alias("is_male"),
        fx.education_code("NAME_EDUCATION_TYPE").alias("education_encoded"),
    )


def application_features(app: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key, label, pass-through columns and every derived application feature (26 columns), then ``keep``."""
    a = _app(app, keep)
    return a.select(
        F.col(KEY), F.col(LABEL),
        "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE",
        fx.safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_income_ratio"),
        fx.safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("annuity_income_ratio"),
        fx.safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("credit_goods_ratio"),
        fx.days_to_years("DAYS_BIRTH").alias("age_years"),
        fx.days_to_years("DAYS_EMPLOYED").alias("years_employed"),
        fx.positive_flag("DAYS_EMPLOYED").alias("is_unemployed"),
        "REGION_POPULATION_RELATIVE", "REGION_RATING_CLIENT",
        *EXT_SOURCES,
        fx.mean_with_missing_as_zero(EXT_SOURCES).alias("ext_source_mean"),
        fx.null_count(EXT_SOURCES).alias("ext_source_nulls"),
        fx.exact_flag("NAME_CONTRACT_TYPE", fx.CASH_LOAN_TEXT).alias("is_cash_loan"),
        fx.exact_flag("CODE_GENDER", fx.MALE_TEXT).alias("is_male"),
        fx.education_code("NAME_EDUCATION_TYPE").alias("education_encoded"),
        "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_6", "FLAG_MOBIL", "FLAG_WORK_PHONE", *keep,
    )


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Per applicant: bureau credits, active ones, credit and debt sums, overdue credits.

    Repeated ``SK_ID_BUREAU`` rows are copies of one credit and count
    once.  De-duplication shuffles on the bureau credit id, which spreads
    even a very large applicant over many tasks; the per-applicant
    aggregate then runs partially in each task first.
    """
    b = select_columns(bureau, BUREAU_INPUT_COLUMNS)
    # Fixed-width flags before de-duplication keep both aggregations hash-based.
    flags = b.select(
        KEY, "SK_ID_BUREAU",
        (F.col("CREDIT_ACTIVE") == "Active").cast("int").alias("_active"),
        "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
        (F.col("AMT_CREDIT_SUM_OVERDUE") > 0).cast("int").alias("_overdue"))
    credits = flags.groupBy("SK_ID_BUREAU").agg(
        *[F.max(c).alias(c) for c in (KEY, "_active", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "_overdue")])
    return credits.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("bureau_loan_count"),
        F.count(F.when(F.col("_active") == 1, F.lit(1))).cast("long").alias("bureau_active_loans"),
        F.sum("AMT_CREDIT_SUM").cast("double").alias("bureau_total_credit"),
        F.sum("AMT_CREDIT_SUM_DEBT").cast("double").alias("bureau_total_debt"),
        F.count(F.when(F.col("_overdue") == 1, F.lit(1))).cast("long").alias("bureau_overdue_count"),
    )


def previous_application_summary(prev: DataFrame) -> DataFrame:
    """Per applicant: earlier applications, approved, refused and approved / all."""
    p = select_columns(prev, PREVIOUS_INPUT_COLUMNS)
    agg = p.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("prev_app_count"),
        _count_where(F.col("NAME_CONTRACT_STATUS") == "Approved").alias("prev_approved"),
        _count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("prev_refused"),
    )
    return agg.withColumn("prev_approval_rate", fx.safe_ratio("prev_approved", "prev_app_count"))


def installment_summary(installments: DataFrame) -> DataFrame:
    """Per applicant: payments, late payments and mean days paid before the due day.

    Exact copies of a row count once; two different rows for one
    installment (a split payment) count twice.  A missing paid day is
    counted but is neither late nor part of the mean.  Positive delay
    means the payment came early.
    """
    i = select_columns(installments.dropDuplicates(),
                       [KEY, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"])
    return i.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("install_count"),
        _count_where(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("install_late_count"),
        F.avg(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")).cast("double")
        .alias("install_avg_delay_days"),
    )


def attach_history(app_features: DataFrame, bureau_agg: DataFrame, prev_agg: DataFrame,
                   install_agg: DataFrame) -> DataFrame:
    """Left-join the three one-row-per-applicant summaries; NULLs are not filled here.

    Every right side has one row per key, so the row count is that of
    the application features and history of unknown applicants drops out.
    """
    joined = (app_features
              .join(bureau_agg, KEY, "left")
              .join(prev_agg, KEY, "left")
              .join(install_agg, KEY, "left"))
    return joined.select(KEY, LABEL, *MODEL_FEATURES)


def fill_history_nulls(df: DataFrame, prefixes: Sequence[str] = HISTORY_PREFIXES) -> DataFrame:
    """Zero-fill only the history columns (names starting with the prefixes)."""
    cols = [c for c in df.columns if c.startswith(tuple(prefixes))]
    return df.select([F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                      if c in cols else F.col(c) for c in df.columns])


def flat_feature_table(app: DataFrame, bureau: DataFrame, prev: DataFrame,
                       installments: DataFrame) -> DataFrame:
    """Key, label and the 36 model features, one row per applicant, in model order."""
    joined = attach_history(application_features(app), bureau_summary(bureau),
                            previous_application_summary(prev), installment_summary(installments))
    return fill_history_nulls(joined)


def select_features(df: DataFrame, exclude: Sequence[str] = (KEY, LABEL)) -> list[str]:
    """Numeric columns other than key and label, in table order."""
    skip = {e.lower() for e in exclude}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name.lower() not in skip]
