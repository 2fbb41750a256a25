"""Listing preparations: raw listings -> standardized numeric features.

A ``Recipe`` declares the steps; ``Preparation(recipe).fit(df)`` learns every
statistic the steps need (medians, modes, the flag set, host-age bounds,
room types, verification tokens, scaling) in a handful of aggregate jobs,
batched by dependency level. The resulting ``PreparedModel`` applies them as
one chain of projections with the statistics as literals: it runs unchanged
on batch and streaming DataFrames, binds features by name, and scores a row
independently of the other rows.

Three recipes are provided:

* ``full``     - 47 features: every fill, flags, host age, amenity counts and
                 the first three verification kinds.
* ``baseline`` - the lightest form: partial fills, room-type
                 indicators, unfilled host age; refuses to fit when a
                 feature is still missing.
* ``compact``  - 29 features: the full recipe without host, location and most
                 night-limit columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.functions.columns import (
    age_in_days,
    bathroom_score,
    list_length,
    parse_percent,
    response_time_score,
)
from spark_tabular.operators.encode import (
    detect_flags,
    first_tokens,
    flag_counts,
    flag_expr,
    is_flag,
    multi_hot_exprs,
    one_hot_categories,
    one_hot_exprs,
)
from spark_tabular.operators.frame import NUMERIC_TYPES, drop_columns, nan_to_null_all
from spark_tabular.operators.scale import min_max_expr, standard_expr
from spark_tabular.operators.stats import exact_medians, modes, moments
from spark_tabular.plans import listings as L
from spark_tabular.session import settled, spread

RATES = ["host_response_rate", "host_acceptance_rate"]
VERIFY_PREFIX = "host_verification_"


class IncompleteFeaturesError(ValueError):
    """A feature still has missing values after preparation."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        super().__init__(f"features still missing after preparation: {', '.join(self.columns)}")


@dataclass(frozen=True)
class Recipe:
    name: str
    drop: tuple[str, ...]
    score_response_time: bool = True
    parse_rates: bool = True
    score_bathrooms: bool = True
    mode_fill: tuple[str, ...] = ()
    median_fill: tuple[str, ...] = ()
    constant_fill: tuple[tuple[str, object], ...] = ()
    zero_fill_by_type: tuple[str, ...] = ()
    host_age: str | None = "filled"  # "filled" (unknown = 0.5 days), "unfilled", or None
    room_one_hot: bool = False
    verification_tokens: int = 3
    verification_match: str = "substring"
    require_complete: bool = True
    align: bool = False  # whether the training table decides a scoring table's flags, tokens and categories
    as_of: str = L.AS_OF


_BASE_DROP = ("host_id", "has_availability", "first_review", "last_review")

FULL = Recipe(
    name="full",
    drop=(*_BASE_DROP, "property_type", "license"),
    mode_fill=("host_is_superhost", "host_has_profile_pic", "instant_bookable"),
    median_fill=tuple(L.MEDIAN_FILL),
    constant_fill=tuple(L.CONSTANT_FILL.items()),
    zero_fill_by_type=(*L.REVIEW_SCORES, "reviews_per_month"),
)

BASELINE = Recipe(
    name="baseline",
    drop=_BASE_DROP,
    score_response_time=False,
    parse_rates=False,
    score_bathrooms=False,
    mode_fill=("host_is_superhost",),
    median_fill=("bedrooms", "beds", "minimum_minimum_nights", "maximum_minimum_nights",
                 "minimum_maximum_nights", "maximum_maximum_nights", "minimum_nights_avg_ntm",
                 "maximum_nights_avg_ntm"),
    zero_fill_by_type=(*L.REVIEW_SCORES, "reviews_per_month"),
    host_age="unfilled",
    room_one_hot=True,
    align=True,
)

BASELINE_FILLED = replace(
    BASELINE,
    name="baseline_filled",
    median_fill=(*BASELINE.median_fill, "host_listings_count", "host_total_listings_count"),
    constant_fill=(("calculated_host_listings_count", 0),),
    host_age="filled",
)

_COMPACT_EXTRA_DROP = ("host_since", "host_is_superhost", "host_verifications", "host_has_profile_pic",
                       "host_identity_verified", "latitude", "longitude", "availability_60", "availability_90",
                       "maximum_nights", "minimum_minimum_nights", "maximum_minimum_nights",
                       "minimum_maximum_nights", "maximum_maximum_nights", "minimum_nights_avg_ntm",
                       "maximum_nights_avg_ntm")

COMPACT = Recipe(
    name="compact",
    drop=(*FULL.drop, *_COMPACT_EXTRA_DROP),
    mode_fill=("instant_bookable",),
    median_fill=tuple(c for c in L.MEDIAN_FILL if c not in _COMPACT_EXTRA_DROP),
    constant_fill=(("bedrooms", 0.0), ("beds", 0.0), ("calculated_host_listings_count", 0),
                   ("reviews_per_month", 0.0), ("minimum_nights", 0)),
    zero_fill_by_type=(*L.REVIEW_SCORES, "reviews_per_month"),
    host_age=None,
    verification_tokens=0,
)

RECIPES = {r.name: r for r in (FULL, BASELINE, BASELINE_FILLED, COMPACT)}


def _tuples(value: object) -> object:
    return tuple(_tuples(v) for v in value) if isinstance(value, list) else value


@dataclass
class PreparedModel:
    """Everything a recipe learned from its training table."""

    recipe: Recipe
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    flags: list = field(default_factory=list)
    host_age_bounds: tuple | None = None
    room_types: list = field(default_factory=list)
    tokens: list = field(default_factory=list)
    scaling: dict = field(default_factory=dict)
    features: list = field(default_factory=list)
    rows: int = 0
    flag_fill: int | None = None  # value of a flag that is neither t nor f

    # -- applying -----------------------------------------------------------

    def _cleaned(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Steps that need no statistics: parse, score and count text columns."""
        r = self.recipe
        df = nan_to_null_all(drop_columns(df, r.drop))
        out = []
        for c in df.columns:
            if c in RATES and r.parse_rates:
                out.append(parse_percent(c).alias(c))
            elif c == "bathrooms_text" and r.score_bathrooms:
                continue
            elif c == "amenities":
                out.append(list_length(c).alias(c))
            elif c == "host_since" and r.host_age is not None:
                fill = 0.5 if r.host_age == "filled" else None
                out.append(age_in_days(c, r.as_of, fill).alias(c))
            else:
                out.append(F.col(c))
        if r.score_response_time:
            out.append(response_time_score("host_response_time").alias("host_response_time_score"))
        if r.score_bathrooms:
            out.append(bathroom_score("bathrooms_text").alias("bathrooms_text_score"))
        return df.select(*out)

    def _fills(self) -> dict[str, object]:
        r = self.recipe
        values: dict[str, object] = {}
        for c in (*r.median_fill, *(RATES if r.parse_rates else ())):
            values[c] = self.medians.get(c)
        for c in r.mode_fill:
            values[c] = self.modes.get(c)
        for c, v in r.constant_fill:
            values[c] = v
        return values

    def _filled(self, df: DataFrame) -> DataFrame:
        r = self.recipe
        values = self._fills()
        types = {f.name: f.dataType for f in df.schema}
        out = []
        for c in df.columns:
            x = F.col(c)
            if c in values and values[c] is not None:
                v = values[c]
                if c in r.median_fill or c in RATES:
                    x = F.coalesce(x.cast("double"), F.lit(float(v)))
                else:
                    x = F.coalesce(x, F.lit(v).cast(types[c]))
            if c in r.zero_fill_by_type:
                zero = F.lit("No Review") if isinstance(types[c], T.StringType) else F.lit(0).cast(types[c])
                x = F.coalesce(x, zero)
            out.append(x.alias(c))
        return df.select(*out)

    def _encoded(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        r = self.recipe
        head, tail = [], []
        if self.tokens and "host_verifications" in df.columns:
            head += multi_hot_exprs("host_verifications", self.tokens, VERIFY_PREFIX, r.verification_match)
        if r.room_one_hot and "room_type" in df.columns:
            head += one_hot_exprs("room_type", self.room_types, "room_type")
        for c in df.columns:
            if c in self.flags:
                flag = flag_expr(c)
                tail.append((flag if self.flag_fill is None else F.coalesce(flag, F.lit(self.flag_fill))).alias(c))
            elif c == "host_since" and self.host_age_bounds is not None:
                tail.append(min_max_expr(c, *self.host_age_bounds).alias(c))
            else:
                tail.append(F.col(c))
        out = df.select(*head, *tail)
        numeric = [f.name for f in out.schema if f.name not in keep and isinstance(f.dataType, NUMERIC_TYPES)]
        return out.select(*keep, *numeric)

    def unscaled(self, df: DataFrame, keep: Sequence[str] = (L.KEY,)) -> DataFrame:
        keep = [c for c in keep if c in df.columns]
        cleaned = self._cleaned(df, keep)
        return self._encoded(self._filled(cleaned), keep)

    def transform(self, df: DataFrame, keep: Sequence[str] = (L.KEY, L.LABEL)) -> DataFrame:
        """keep... + the training features, standardized, in training order."""
        keep = [c for c in keep if c in df.columns]
        return self._scaled(self.unscaled(df, keep), keep)

    def _scaled(self, base: DataFrame, keep: Sequence[str]) -> DataFrame:
        missing = [c for c in self.features if c not in base.columns]
        if missing:
            raise KeyError(f"features of the training table are absent here: {missing}")
        return base.select(*keep, *[standard_expr(c, *self.scaling[c]).alias(c) for c in self.features])

    # -- persistence ----------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps({
            "recipe": asdict(self.recipe), "medians": self.medians, "modes": self.modes, "flags": self.flags,
            "host_age_bounds": self.host_age_bounds, "room_types": self.room_types, "tokens": self.tokens,
            "scaling": self.scaling, "features": self.features, "rows": self.rows, "flag_fill": self.flag_fill,
        })

    @staticmethod
    def from_json(text: str) -> PreparedModel:
        d = json.loads(text)
        return PreparedModel(
            Recipe(**{k: _tuples(v) for k, v in d["recipe"].items()}), d["medians"], d["modes"], d["flags"],
            tuple(d["host_age_bounds"]) if d["host_age_bounds"] else None, d["room_types"], d["tokens"],
            {k: tuple(v) for k, v in d["scaling"].items()}, d["features"], d["rows"], d["flag_fill"])


class Preparation:
    """Learns a recipe's statistics from a listings table."""

    def __init__(self, recipe: Recipe | str = FULL, key: str = L.KEY, label: str = L.LABEL):
        self.recipe = RECIPES[recipe] if isinstance(recipe, str) else recipe
        self.key, self.label = key, label

    def fit(self, df: DataFrame, like: PreparedModel | None = None) -> PreparedModel:
        """Learn from ``df``.

        ``like`` gives the flags, tokens and categories instead, so that features
        agree; whatever a row lacks of them is 0.
        """
        return self.fit_transform(df, like)[0]

    def fit_transform(self, df: DataFrame, like: PreparedModel | None = None) -> tuple[PreparedModel, DataFrame]:
        """What ``fit`` learns from ``df``, and key, label and features of ``df`` as ``transform`` gives them.

        Text is parsed once: every statistic and the features are taken from the stored outcome.
        """
        r = self.recipe
        model = PreparedModel(r)
        keep = [c for c in (self.key, self.label) if c in df.columns]
        cleaned = settled(model._cleaned(spread(df), keep), "preparation")
        cleaned_cols = set(cleaned.columns)
        # Level 1: fill values, flag counts, tokens and categories (independent of each other).
        median_cols = [c for c in (*r.median_fill, *(RATES if r.parse_rates else ())) if c in cleaned_cols]
        model.medians = exact_medians(cleaned, median_cols)
        model.modes = modes(cleaned, [c for c in r.mode_fill if c in cleaned_cols], value_type="string")
        fills = {**model.modes, **{c: v for c, v in r.constant_fill if isinstance(v, str)}}
        strings = [f.name for f in cleaned.schema if isinstance(f.dataType, T.StringType) and f.name not in keep]
        counts = flag_counts(cleaned, strings)
        model.flags = [c for c in strings if is_flag(counts[c], fills.get(c))]
        if r.verification_tokens and "host_verifications" in cleaned_cols:
            model.tokens = first_tokens(cleaned, "host_verifications", [self.key], r.verification_tokens)
        if r.room_one_hot and "room_type" in cleaned_cols:
            model.room_types = one_hot_categories(cleaned, "room_type")
        if r.host_age is not None and "host_since" in cleaned_cols:
            b = cleaned.agg(F.min("host_since").alias("lo"), F.max("host_since").alias("hi")).first()
            model.host_age_bounds = (b["lo"], b["hi"])
        if like is not None:
            model.flags, model.tokens, model.room_types, model.flag_fill = like.flags, like.tokens, like.room_types, 0
        # Level 2: scaling statistics of the finished features, and their completeness.
        features_df = model._encoded(model._filled(cleaned), keep)
        model.features = [c for c in features_df.columns if c not in keep]
        found = moments(features_df.withColumn("__rows", F.lit(1)), [*model.features, "__rows"])
        model.rows = found["__rows"]["n"]
        model.scaling = {c: (found[c]["mean"], found[c]["std_pop"]) for c in model.features}
        incomplete = [c for c in model.features if found[c]["n"] < model.rows]
        if incomplete and r.require_complete:
            raise IncompleteFeaturesError(incomplete)
        return model, model._scaled(features_df, keep)


def detect_listing_flags(df: DataFrame) -> list[str]:
    """The text columns of a raw listings table whose values are exactly {t, f}."""
    strings = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return detect_flags(df, strings)
