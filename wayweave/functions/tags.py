"""Column expressions over the tag map of a node or way. Keys and values match exactly unless noted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the highway tag that mark a way as walkable.
WALKABLE_HIGHWAYS = (
    "bridleway crossing footway living_street path pedestrian residential road service sidewalk steps track"
).split()

# Values of the power tag that mark a way as a power line.
POWER_LINES = "cable line minor_line".split()

# Road classes by tag key, in order of precedence. Each entry holds the first class ID and the
# tag values, which are numbered consecutively from that ID.
ROAD_CLASSES = {
    "highway": (
        100,
        (
            "road motorway motorway_link motorway_junction trunk trunk_link primary primary_link "
            "secondary tertiary residential living_street service track pedestrian services "
            "bus_guideway path cycleway footway bridleway byway steps unclassified "
            "secondary_link tertiary_link"
        ).split(),
    ),
    "cycleway": (201, "lane track opposite_lane opposite".split()),
    "tracktype": (301, "grade1 grade2 grade3 grade4 grade5".split()),
}
HIGHWAYS = ROAD_CLASSES["highway"][1]
CYCLEWAYS = ROAD_CLASSES["cycleway"][1]

# Codes for the recognised oneway values; anything else maps to 0.
ONEWAY_CODES = {"yes": 1, "no": 2, "reversed": -1}

# Default speed in km/h for a way without a speed tag, and the sentinel for a non-numeric tag.
DEFAULT_SPEED = 50
INVALID_SPEED = -9999

SPEED_KEYS = ("maxspeed", "maxspeed:forward", "maxspeed:backward")

# A cast alone would also accept "50d", "NaN" and "inf".
_DECIMAL_PATTERN = (
    r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def has_tag(tags: Column, key: str, values: Iterable[str] | None = None) -> Column:
    """Return whether the tag is present and, if ``values`` is given, matches one of them. Never null."""
    value = tags[key]
    return value.isNotNull() if values is None else value.isin(*values).eqNullSafe(True)


def is_flag_set(tags: Column, key: str) -> Column:
    """Return whether a flag such as ``bridge`` is present with any value other than ``no``."""
    return (tags[key] != "no").eqNullSafe(True)


def is_area(tags: Column) -> Column:
    return tags["area"].eqNullSafe("yes")


def is_walkable(tags: Column) -> Column:
    return has_tag(tags, "highway", WALKABLE_HIGHWAYS) & ~is_area(tags)


def is_waterway(tags: Column) -> Column:
    return has_tag(tags, "waterway") & ~is_area(tags)


def is_power_line(tags: Column) -> Column:
    return has_tag(tags, "power", POWER_LINES) & ~is_area(tags)


def is_routable(tags: Column) -> Column:
    """Return the standard road filter. Note that it checks ``tracktype`` against the cycleway values."""
    return (
        has_tag(tags, "highway", HIGHWAYS)
        | has_tag(tags, "cycleway", CYCLEWAYS)
        | has_tag(tags, "tracktype", CYCLEWAYS)
    )


def has_road_class(tags: Column) -> Column:
    return road_class(tags).isNotNull()


def road_class(tags: Column) -> Column:
    """Return the class ID from the first ``ROAD_CLASSES`` key with a recognised value, or null."""
    return F.coalesce(
        *(
            _position_in_list(tags[key], values) + (first_id - 1)
            for key, (first_id, values) in ROAD_CLASSES.items()
        )
    )


def road_class_key(class_id: Column) -> Column:
    """Return the tag key that a road class ID was derived from."""
    return F.coalesce(
        *(
            F.when(class_id >= first_id, key)
            for key, (first_id, _) in reversed(ROAD_CLASSES.items())
        )
    )


def oneway_code(value: Column) -> Column:
    """Return 1 for yes, 2 for no, -1 for reversed and 0 for anything else, ignoring case."""
    lowercase_value = F.lower(value)
    return F.coalesce(
        *(
            F.when(lowercase_value == label, code)
            for label, code in ONEWAY_CODES.items()
        ),
        F.lit(0),
    )


def oneway_label(value: Column) -> Column:
    """Normalise a oneway value to ``YES``, ``NO``, ``REVERSED`` or ``UNKNOWN``."""
    return F.when(F.lower(value).isin(*ONEWAY_CODES), F.upper(value)).otherwise(
        "UNKNOWN"
    )


def parse_speed(value: Column) -> Column:
    """Parse a decimal string to the nearest integer, rounding ties up; return ``INVALID_SPEED`` on failure."""
    number = F.regexp_extract(value, _DECIMAL_PATTERN, 1).try_cast("double")
    return F.coalesce(F.floor(number + 0.5).try_cast("int"), F.lit(INVALID_SPEED))


def directional_speed(tags: Column, direction: str) -> Column:
    """Return the ``forward`` or ``backward`` speed. ``maxspeed`` takes precedence even if it is invalid."""
    return parse_speed(
        F.coalesce(
            tags["maxspeed"], tags[f"maxspeed:{direction}"], F.lit(str(DEFAULT_SPEED))
        )
    )


def format_tags(tags: str = "tags") -> Column:
    """Format tags as ``|``-separated ``key=value`` pairs, sorted by key in code point order; empty if there are none."""
    pairs = f"transform(sort_array(map_entries({tags})), tag -> concat(tag.key, '=', tag.value))"
    return F.expr(f"concat_ws('|', {pairs})")


def _position_in_list(value: Column, values: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or null if it is absent."""
    return F.nullifzero(F.find_in_set(value, F.lit(",".join(values))))
