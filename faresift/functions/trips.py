"""Column expressions that derive itinerary attributes from an offer's text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import elt, lit, regexp_extract, when

from faresift.functions.text import has_text, contains_word, null_if_empty, strip

# Flight types, from most to least preferred.
DIRECT, VIA_HUB, VIA_OTHER = range(3)

# Result page markers for nonstop flights, transfers, stopovers and next-day arrivals.
NONSTOP = "直飞"
TRANSFER = "转"
STOPOVER = "经停"
_TRANSFER_CITY_PATTERN = f"{TRANSFER}([一-龥]+)"
_NEXT_DAY = r"\+1|次日|(?i:day)"


def type_priority(transit_city: Column, arrival_city: Column, hub: str) -> Column:
    """Classify a trip as `DIRECT`, `VIA_HUB` or `VIA_OTHER`. Trips to the hub count as direct."""
    is_direct = (
        ~has_text(transit_city)
        | transit_city.contains(NONSTOP)
        | (strip(arrival_city) == hub)
    )
    return (
        when(is_direct, DIRECT)
        .when(transit_city.contains(hub), VIA_HUB)
        .otherwise(VIA_OTHER)
    )


def type_label(priority: Column, hub: str) -> Column:
    """Return the display label for a `type_priority` value."""
    return elt(priority + 1, lit(NONSTOP), lit(f"{hub}中转"), lit("其他中转"))


def transit_city(transfer_text: Column, hub: str) -> Column:
    """Return the hub if `transfer_text` contains it, else the Chinese name after 转, or null."""
    extracted_city = null_if_empty(
        regexp_extract(transfer_text, _TRANSFER_CITY_PATTERN, 1)
    )
    return when(transfer_text.contains(hub), hub).otherwise(extracted_city)


def has_plane_change(transfer_text: Column) -> Column:
    """Check whether `transfer_text` indicates a plane change, even if the city cannot be parsed."""
    return contains_word(transfer_text, TRANSFER)


def lands_next_day(arrive_time_text: Column) -> Column:
    """Check whether the arrival time has a next-day marker; false for null."""
    return arrive_time_text.isNotNull() & arrive_time_text.rlike(_NEXT_DAY)


def is_flight(flight_no_text: Column, depart_time_text: Column) -> Column:
    """Check whether a result item is a flight. Ads have no flight number or departure time."""
    return has_text(flight_no_text) | has_text(depart_time_text)
