"""Business defaults and traveller preferences used for ranking."""

from dataclasses import dataclass

# Preferred city for connecting flights.
HUB = "上海"

# Maximum number of offers captured per search.
OFFERS_PER_SEARCH = 5

# Number of failed page loads after which a search is abandoned.
MAX_LOAD_ATTEMPTS = 3

# Defaults for omitted plan settings: 60 consecutive flight dates, starting tomorrow.
PLAN_DEFAULTS = {
    "hub_city": HUB,
    "crawl_days": 60,
    "days_interval": 1,
    "start_interval": 1,
}


@dataclass(frozen=True)
class Preferences:
    """Offer ranking criteria and the number of recommendations to return.

    Attributes:
        hub: connections through this city rank after direct flights and before all others.
        from_hour: start hour of the preferred departure window (inclusive).
        until_hour: end hour of the preferred departure window (exclusive).
        size: number of departures to recommend.
        zero_is_missing: rank a price of 0 as missing. The crawler writes 0 when it cannot parse
            a price, which would otherwise rank as the cheapest.
        text_key: deduplicate departures on a dash-concatenated key, as in a spreadsheet column.
            Keys can collide: A-B to C and A to B-C count as the same route.
    """

    hub: str = HUB
    from_hour: int = 15
    until_hour: int = 18
    size: int = 10
    zero_is_missing: bool = False
    text_key: bool = False

    def __post_init__(self) -> None:
        if not self.hub:
            raise ValueError("hub must name a city")
        if not 0 <= self.from_hour <= self.until_hour <= 24:
            raise ValueError(
                "preferred hours must satisfy 0 <= from_hour <= until_hour <= 24"
            )
        if self.size < 1:
            raise ValueError("size must be at least 1")


DEFAULT_PREFERENCES = Preferences()
