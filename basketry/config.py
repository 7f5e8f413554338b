"""Defaults shared by the operators: scoring time, weights, windows, list sizes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# Time all scores are computed at; events after it are ignored.
DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Event weights of the recommender strategies, by interaction type.
# Types match exactly, so e.g. "View" or "wishlist" fall to the default.
EVENT_WEIGHTS = {"view": 1, "add_to_cart": 3, "purchase": 5}
# Weights used by the home-location cold-start strategy.
LOCATION_WEIGHTS = {"view": 1, "add_to_cart": 2, "purchase": 3}
# The interaction types a client may submit.
VALID_TYPES = ("view", "add_to_cart", "purchase")

# Trailing window of the recency strategy and of the warm/stale routing.
RECENCY_WINDOW = timedelta(days=30)
# Window and decay rate of the older recency formula.
NOVELTY_WINDOW = timedelta(seconds=180)
DECAY_RATE = 0.05

# Recency formula coefficients: affinity terms, exploration terms, constant bonus.
CATEGORY_AFFINITY = 0.30
BRAND_AFFINITY = 0.25
OTHER_CATEGORY_TERM = 0.10
OTHER_BRAND_TERM = 0.065
PRODUCT_TERM = 0.065
NOVELTY_BONUS = 0.2

# List sizes.
NEIGHBOURS = 5
PER_STRATEGY = 10
LIST_SIZE = 20

# Matrix factorisation.
MF_FACTORS = 50
MF_LR = 0.01
MF_REG = 0.1
MF_EPOCHS = 30
MF_STEPS = 3
MF_UPDATE_CUTOFF = datetime(2024, 3, 25, tzinfo=timezone.utc)

# Decimal places used when comparing float scores for ranking.
SCORE_DECIMALS = 9


def as_utc(ts: datetime | str | None) -> datetime:
    """Normalise an as_of argument to an aware UTC datetime."""
    if ts is None:
        return DEFAULT_AS_OF
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
