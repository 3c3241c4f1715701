"""Scoring requests: raw JSON bodies to typed application rows.

A request body is one JSON object.  Its 20 known fields are matched
ignoring case (an all-lower-case spelling wins over others), accept a
number or a string holding a number, and fall back to defaults when
absent, ``null`` or ``NaN``.  Every other field is kept in ``extras``
under the name it was sent with.  Bodies that are not a JSON object are
marked instead of being dropped.

Parsing is one projection per row (``from_json`` into a string map and
higher-order functions over it), so it runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# Request fields: name -> (type, default).  None as default means the field
# stays NULL when absent (the four required fields and the external scores).
REQUEST_FIELDS: dict[str, tuple[str, object]] = {
    "amt_credit": ("double", None),
    "amt_annuity": ("double", None),
    "amt_income_total": ("double", None),
    "amt_goods_price": ("double", 0.0),
    "age_years": ("double", None),
    "years_employed": ("double", 0.0),
    "ext_source_1": ("double", None),
    "ext_source_2": ("double", None),
    "ext_source_3": ("double", None),
    "is_male": ("long", 0),
    "is_cash_loan": ("long", 0),
    "education_encoded": ("long", 0),
    "bureau_loan_count": ("long", 0),
    "bureau_active_loans": ("long", 0),
    "bureau_total_debt": ("double", 0.0),
    "bureau_overdue_count": ("long", 0),
    "prev_app_count": ("long", 0),
    "prev_approval_rate": ("double", 0.0),
    "install_late_count": ("long", 0),
    "install_avg_delay_days": ("double", 0.0),
}
REQUIRED_FIELDS = ("amt_credit", "amt_annuity", "amt_income_total", "age_years")

MALFORMED = "malformed"
EMPTY = "empty"
BAD_TYPE = "bad_type"

_MAP = "_fields"


def other_spellings(fields: Column) -> Column:
    """Known fields sent in another case, keyed by their lower-case name (first spelling kept)."""
    known = F.array(*[F.lit(n) for n in REQUEST_FIELDS])
    empty = F.create_map().cast(MapType(StringType(), StringType()))

    def add(acc, e):
        low = F.lower(e["key"])
        keep = ((low != e["key"]) & F.array_contains(known, low) & ~F.map_contains_key(acc, low))
        return F.when(keep, F.map_concat(acc, F.create_map(low, e["value"]))).otherwise(acc)

    return F.aggregate(F.map_entries(fields), empty, add)


def field_text(fields: Column, others: Column, name: str) -> Column:
    """Text value of field ``name`` matched ignoring case; the lower-case spelling wins."""
    return F.when(F.map_contains_key(fields, F.lit(name)), F.try_element_at(fields, F.lit(name))) \
        .otherwise(F.try_element_at(others, F.lit(name)))


_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """Numeric value of a field's text: a decimal number, or one of JSON's non-finite tokens
    (which the parser returns as quoted text)."""
    unquoted = F.regexp_replace(text, r'^"(NaN|[+-]?Infinity)"$', "$1")
    return F.when(unquoted.rlike(_DECIMAL) | unquoted.rlike(r"^(NaN|[+-]?Infinity)$"), unquoted.try_cast("double"))


_END = "end of body"


def _one_object(body: Column) -> Column:
    """Whether the text is exactly one JSON object: in a list with an end mark after it, both are found alone."""
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "array<string>", {"allowSingleQuotes": "false"})
    return body.startswith("{") & (F.size(parts) == 2) & F.try_element_at(parts, F.lit(2)).eqNullSafe(F.lit(_END))


# Noncharacters, which text does not contain: an escaped backslash, an escaped quote, the start of a number.
_BACKSLASH, _QUOTE, _NUMBER = "\ufdd0", "\ufdd1", "\ufdd2"


def _numbers_as_text(body: Column) -> Column:
    """The JSON text with every number as marked text: the parser would write 1.10 as 1.1 and 1e5 as 100000.0."""
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    # quotes now only open and close text, so every other piece lies outside
    pieces = F.transform(F.split(plain, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.regexp_replace(piece, r"(-?[0-9][0-9.eE+-]*)", f'"{_NUMBER}$1"')).otherwise(piece))
    marked = F.array_join(pieces, '"')
    return F.replace(F.replace(marked, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))


def _numbers_as_sent(value: Column) -> Column:
    """Undo the marks in a field's value: a number, or JSON text that holds some."""
    return F.when(value.contains(_NUMBER), F.regexp_replace(
        F.regexp_replace(value, f'"{_NUMBER}([^"]*)"', "$1"), f"^{_NUMBER}", "")).otherwise(value)


def parse_applications(requests: DataFrame, body: str = "body",
                       keep: tuple[str, ...] = ("request_id", "sent_at")) -> DataFrame:
    """One typed row per request row with ``extras`` and ``parse_error`` (NULL when parsed).

    The work is staged in narrow projections (field text, then number,
    then checks) so each field's lookup is computed once per row.
    """
    trimmed = F.regexp_replace(F.col(body), r"^\s+|\s+$", "")
    parsed = requests.select(*keep, F.col(body).isNull().alias("_empty"),
                             F.when(_one_object(trimmed), F.transform_values(F.from_json(
                                 _numbers_as_text(trimmed), MapType(StringType(), StringType()),
                                 {"allowSingleQuotes": "false"}), lambda _, v: _numbers_as_sent(v))).alias(_MAP))
    fields = F.col(_MAP)
    with_others = parsed.select(*keep, "_empty", _MAP, other_spellings(fields).alias("_others"))
    texts = with_others.select(*keep, "_empty", _MAP,
                               *[field_text(fields, F.col("_others"), n).alias(f"_t_{n}")
                                 for n in REQUEST_FIELDS])
    numbers = texts.select(*keep, "_empty", _MAP,
                           *[F.col(f"_t_{n}") for n in REQUEST_FIELDS],
                           *[number(F.col(f"_t_{n}")).alias(f"_v_{n}") for n in REQUEST_FIELDS])

    checked, bad = [], []
    for name, (kind, default) in REQUEST_FIELDS.items():
        text, num = F.col(f"_t_{name}"), F.col(f"_v_{name}")
        absent = text.isNull() | F.isnan(num)
        not_number = text.isNotNull() & num.isNull()
        if kind == "long":
            fraction = (~absent & num.isNotNull()
                        & ((num != F.floor(num)) | (F.abs(num) == F.lit(float("inf")))))
            is_bad = not_number | fraction
        else:
            is_bad = not_number
        value = F.when(~absent & ~is_bad, num)
        if kind == "long":
            value = value.cast("long")
        if default is not None:
            value = F.coalesce(value, F.lit(default).cast(kind))
        checked.append(value.cast(kind).alias(name))
        bad.append(F.coalesce(is_bad, F.lit(False)).alias(f"_bad_{name}"))
    flagged = numbers.select(*keep, "_empty", _MAP, *checked, *bad)

    any_bad = F.lit(False)
    for name in REQUEST_FIELDS:
        any_bad = any_bad | F.col(f"_bad_{name}")
    error = (F.when(F.col("_empty"), F.lit(EMPTY))
             .when(fields.isNull(), F.lit(MALFORMED))
             .when(any_bad, F.lit(BAD_TYPE)))
    known = F.array(*[F.lit(n) for n in REQUEST_FIELDS])
    extras = F.map_filter(fields, lambda k, v: ~F.array_contains(known, F.lower(k)))
    # JSON text of the values that are neither text nor numbers
    extras = F.transform_values(extras, lambda _, v: F.coalesce(
        F.regexp_replace(v, r'^"(NaN|[+-]?Infinity)"$', "$1"), F.lit("null")))
    staged = flagged.select(*keep, *REQUEST_FIELDS, extras.alias("extras"), error.alias("parse_error"))
    ok = F.col("parse_error").isNull()
    return staged.select(
        *keep,
        *[F.when(ok, F.col(n)).alias(n) for n in REQUEST_FIELDS],
        F.when(ok, F.col("extras")).alias("extras"),
        "parse_error")
