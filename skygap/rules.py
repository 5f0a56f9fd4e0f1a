"""Encounter detection thresholds and other domain constants."""

from dataclasses import dataclass

# Factory default ICAO address on many transponders; it does not identify a unique aircraft.
SHARED_ADDRESS = "000000"
# Traffic above this altitude flies at flight levels.
HIGH_ALTITUDE_FT = 18_000
IS_HIGH = f"alt > {HIGH_ALTITUDE_FT}"
# Maximum plausible speed and vertical rate in the feeds; anything higher is a decoding error or another aircraft.
MAX_KM_PER_S = 0.4
MAX_FT_PER_S = 250
# A longer gap between a pair's encounters ends the episode.
EPISODE_GAP_S = 60
# A longer gap between positions ends the flight leg.
LEG_GAP_S = 600
# Data is late if its arrival time differs from its event time by more than this.
LATE_AFTER_S = 600
# On-time data can have an event time up to LATE_AFTER_S before or after its arrival. In a stream ordered
# by arrival, no on-time record can therefore lag the maximum event time seen by this much.
SETTLED_AFTER_S = 2 * LATE_AFTER_S + 1


@dataclass(frozen=True)
class Rules:
    """Thresholds that define an encounter.

    Attributes:
        floor_ft: Positions at or below this altitude are treated as on the ground.
        box_deg: Maximum difference in latitude, and in longitude, within a pair.
        vertical_ft: Exclusive upper bound on a pair's altitude difference.
        horizontal_km: Exclusive upper bound on a pair's great-circle distance.
        airport_deg: Half-width of an airport's zone in latitude and in longitude.
        airport_height_ft: Height of an airport's zone above its elevation.
    """

    floor_ft: int = 500
    box_deg: float = 0.01
    vertical_ft: int = 1000
    horizontal_km: float = 1.0
    airport_deg: float = 0.1
    airport_height_ft: int = 2000

    def __post_init__(self) -> None:
        for name in ("box_deg", "vertical_ft", "horizontal_km", "airport_deg"):
            if not getattr(self, name) > 0:
                raise ValueError(
                    f"{name} must be positive, not {getattr(self, name)!r}"
                )


DEFAULT_RULES = Rules()
