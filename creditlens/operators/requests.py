"""Request checks and request-time features.

``distinct_requests`` keeps one row per ``request_id`` (the earliest
``sent_at``, then the smallest body, a NULL body last) with a partial
aggregation, so repeated deliveries never gather in one task.
``validate_applications`` then applies the required-field rules and
splits accepted requests from the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.features import MODEL_FEATURES
from creditlens.session import reliable_checkpoint
from creditlens.sources.requests import REQUEST_FIELDS, number, parse_applications

ID = "request_id"
SERVING_FEATURES = ["credit_income_ratio", "annuity_income_ratio", "credit_goods_ratio",
                    "ext_source_mean", "ext_source_nulls", "is_unemployed"]
# Required amounts (> 0) and the open age interval (18, 100).
POSITIVE_FIELDS = ("amt_credit", "amt_annuity", "amt_income_total")
AGE_FIELD, AGE_MIN, AGE_MAX = "age_years", 18.0, 100.0


def distinct_requests(raw: DataFrame, sent_at: str = "sent_at", body: str = "body") -> DataFrame:
    """One row ``(request_id, sent_at, body)`` per request id: earliest ``sent_at``, then smallest
    body, NULL body last.  Copies are reduced before the shuffle and before any parsing."""
    order = F.struct(F.col(sent_at), F.col(body).isNull(), F.col(body))
    return raw.groupBy(ID).agg(F.min(order).alias("_first")).select(
        ID, F.col(f"_first.{sent_at}").alias(sent_at), F.col(f"_first.{body}").alias(body))


def validation_errors() -> Column:
    """Failed rules in order; 'body' alone when the body did not parse."""
    checks = [F.when(~(F.coalesce(F.col(f) > 0, F.lit(False))), F.lit(f)) for f in POSITIVE_FIELDS]
    age = F.col(AGE_FIELD)
    checks.append(F.when(~F.coalesce((age > AGE_MIN) & (age < AGE_MAX), F.lit(False)), F.lit(AGE_FIELD)))
    return (F.when(F.col("parse_error").isNotNull(), F.array(F.lit("body")))
            .otherwise(F.array_compact(F.array(*checks))))


def validate_applications(parsed: DataFrame) -> DataFrame:
    """Add ``errors`` (array of failed rules) and ``valid`` to parsed requests."""
    return (parsed.withColumn("errors", validation_errors())
            .withColumn("valid", F.size("errors") == 0))


def checked_requests(raw: DataFrame) -> DataFrame:
    """Distinct, parsed and validated requests: parsed fields plus ``valid`` and ``errors``."""
    return check_distinct(distinct_requests(raw))


def check_distinct(requests: DataFrame) -> DataFrame:
    """Parse and validate requests that have one row per id.

    The parsed rows are kept in the checkpoint folder: later filters would otherwise be
    pushed into the long parsing projection and repeat it.
    """
    return reliable_checkpoint(validate_applications(parse_applications(requests)))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("valid")).drop("valid", "errors", "parse_error")


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("valid"))


def serving_feature_columns() -> dict[str, Column]:
    """The six request-time features.  Divisors are floored at 1; these rules differ from
    the training-table formulas on purpose."""
    income = F.greatest(F.col("amt_income_total"), F.lit(1.0))
    goods = F.greatest(F.col("amt_goods_price"), F.lit(1.0))
    ext = [F.col(f"ext_source_{i}") for i in (1, 2, 3)]
    return {
        "credit_income_ratio": F.col("amt_credit") / income,
        "annuity_income_ratio": F.col("amt_annuity") / income,
        "credit_goods_ratio": F.col("amt_credit") / goods,
        "ext_source_mean": sum((F.coalesce(e, F.lit(0.0)) for e in ext), F.lit(0.0)) / F.lit(3.0),
        "ext_source_nulls": sum((e.isNull().cast("long") for e in ext), F.lit(0).cast("long")),
        "is_unemployed": F.when(F.coalesce(F.col("years_employed"), F.lit(0.0)) <= 0, F.lit(1))
        .otherwise(F.lit(0)).cast("long"),
    }


def serving_features(accepted_requests: DataFrame) -> DataFrame:
    cols = serving_feature_columns()
    return accepted_requests.select(ID, *[c.alias(n) for n, c in cols.items()])


EXTRAS_BY_LOWER_NAME = "_extras_lc"


def with_lower_extras(df: DataFrame) -> DataFrame:
    """Add the extras keyed by lower-case name (first spelling kept), built once per row."""
    empty = F.create_map().cast("map<string,string>")

    def add(acc, e):
        low = F.lower(e["key"])
        return F.when(F.map_contains_key(acc, low), acc).otherwise(
            F.map_concat(acc, F.create_map(low, e["value"])))

    entries = F.coalesce(F.map_entries(F.col("extras")),
                         F.array().cast("array<struct<key:string,value:string>>"))
    return df.withColumn(EXTRAS_BY_LOWER_NAME, F.aggregate(entries, empty, add))


def _extra_number(name: str) -> Column:
    """A numeric extra field named ``name`` (ignoring case), else NULL."""
    text = F.try_element_at(F.col(EXTRAS_BY_LOWER_NAME), F.lit(name))
    value = number(text)
    return F.when(~F.isnan(value), value)


def feature_value_columns(features: list[str] = MODEL_FEATURES,
                          fill_external: dict[str, float] | None = None) -> list[Column]:
    """One double per model feature: serving feature, else request field, else numeric extra,
    else 0.0.  ``fill_external`` optionally replaces a NULL external score with a sentinel.
    The input must carry the column added by ``with_lower_extras``."""
    derived = serving_feature_columns()
    out = []
    for f in features:
        low = f.lower()
        if low in derived:
            v = derived[low]
        elif low in REQUEST_FIELDS:
            v = F.col(low)
            if fill_external and low in fill_external:
                v = F.coalesce(v.cast("double"), F.lit(fill_external[low]))
        else:
            v = _extra_number(low)
        out.append(F.coalesce(v.cast("double"), F.lit(0.0)))
    return out


def align_features(accepted_requests: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """``(request_id, features)``: the model's feature vector as an array of doubles."""
    staged = with_lower_extras(accepted_requests)
    return staged.select(ID, F.array(*feature_value_columns(features)).alias("features"))
