"""Business rules of the ride analytics, kept in one place.

The exploratory measures use a fixed rule set for promotion codes; the
warehouse reads its rules from the ``promo_rules`` table and its geography
from ``city_regions``, and the values below are the defaults those tables
carry.  Every function that applies a rule takes it as a parameter, so a
different rule set never needs a code change.
"""

from __future__ import annotations

from dataclasses import dataclass

# Code given to rides that carry no promotion.
NO_PROMO = "NO_PROMO"

# A ride longer than this many kilometres is a long ride.
LONG_RIDE_KM = 40

# Country of every served city, known or not.
COUNTRY = "United States"


@dataclass(frozen=True)
class PromoRule:
    """How a promotion code reduces the fare.

    ``PERCENTAGE`` codes take ``rate`` (a fraction) off the gross fare;
    ``FIXED`` codes take ``amount`` dollars off; ``NONE`` takes nothing.
    """

    code: str
    kind: str
    rate: float = 0.0
    amount: float = 0.0


# Promotion rules of the exploratory report: code, kind, fraction, fixed USD.
EXPLORATORY_PROMO_RULES = (
    PromoRule("DISCOUNT10", "PERCENTAGE", rate=0.10),
    PromoRule("SAVE20", "PERCENTAGE", rate=0.20),
    PromoRule("WELCOME5", "FIXED", amount=5.0),
)

# Default geography of the served cities: city, state, region.
CITY_GEOGRAPHY = (
    ("Los Angeles", "California", "West Coast"),
    ("San Francisco", "California", "West Coast"),
    ("Chicago", "Illinois", "Midwest"),
    ("New York", "New York", "East Coast"),
    ("Miami", "Florida", "East Coast"),
)
