"""Action weights, blend weights and score rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training action weights: how strongly each logged action signals interest.
TRAINING_ACTION_WEIGHTS = {"search": 1, "view": 2, "click": 2, "add_to_cart": 3, "purchase": 4}

# Live (serving) action weights for the trailing session; any other action weighs 1.
LIVE_ACTION_WEIGHTS = {"view": 1, "add_to_cart": 2, "purchase": 3}
LIVE_DEFAULT_WEIGHT = 1

# Context score weights for hour fit, season fit and expiry urgency; they sum to 1.
CONTEXT_WEIGHTS = (0.45, 0.30, 0.25)

# Serving blends: browsers mix session share and context, buyers content and context.
SERVING_SESSION_WEIGHTS = (0.4, 0.6)
SERVING_CONTENT_WEIGHTS = (0.4, 0.6)

# Offline blends used for the feature table.
OFFLINE_SESSION_WEIGHTS = (0.5, 0.5)
OFFLINE_CONTENT_WEIGHTS = (0.6, 0.4)

# Actions that count as strong engagement for ground truth (score >= 3).
RELEVANT_ACTIONS = ("add_to_cart", "purchase")


def action_score(action: Column | str, weights: dict | None = None,
                 default: int | None = None) -> Column:
    """Weight of an action, matched exactly (case-sensitive).

    Unknown actions get ``default`` (null unless given).  Written as a CASE
    chain so it stays inside whole-stage code generation.
    """
    weights = TRAINING_ACTION_WEIGHTS if weights is None else weights
    col = F.col(action) if isinstance(action, str) else action
    expr = None
    for name, weight in weights.items():
        expr = (F.when(col == name, F.lit(weight)) if expr is None
                else expr.when(col == name, F.lit(weight)))
    fallback = F.lit(default).cast("int") if default is not None else F.lit(None).cast("int")
    return expr.otherwise(fallback).cast("int")


def live_action_score(action: Column | str) -> Column:
    return action_score(action, LIVE_ACTION_WEIGHTS, LIVE_DEFAULT_WEIGHT)


def round_half_up(x: Column, digits: int = 4) -> Column:
    """Round half away from zero for non-negative scores.

    ``floor(x * 10^d + 0.5 + 1e-7) / 10^d``; the tiny nudge keeps binary
    representation noise (0.12345 stored as 0.1234499...) on the upper side,
    so ties round the same way on every engine.
    """
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5 + 1e-7)) / F.lit(scale)


def clip01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def context_score(h_i: Column, s_i: Column, d_i: Column,
                  weights: tuple = CONTEXT_WEIGHTS) -> Column:
    wh, ws, wd = weights
    return F.lit(wh) * h_i + F.lit(ws) * s_i + F.lit(wd) * d_i
