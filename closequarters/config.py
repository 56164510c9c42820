"""Parameters of the encounter analytics, with the defaults of the study.

Every threshold of the cleaning, pairing and reconstruction rules is a field of a
frozen dataclass, so a job can be rerun with other settings without touching the
operators. Geometry is flat-earth around the study centre, as the rules define it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

# Metres per degree of latitude used by the flat-earth boxes (pair box, study box).
METRES_PER_DEGREE_LAT = 111132.0
# Mean earth radius in metres used by every great-circle distance.
EARTH_RADIUS_M = 6371000.0
# One nautical mile in metres.
METRES_PER_NM = 1852.0

# Ship identities (MMSI) accepted as vessels, both ends included.
MMSI_MIN, MMSI_MAX = 200000000, 799999999
# Speed over ground accepted as valid, knots, both ends included.
SOG_MIN, SOG_MAX = 0.0, 50.0
# Hull length assumed when a report carries none, metres.
DEFAULT_LENGTH_M = 20.0
# Vessel type used when a report carries none and no override applies.
UNKNOWN_TYPE = "Unknown"

# Substrings of the lower-cased vessel type that give a vessel its pairing role.
CARGO_KEYWORDS = ("cargo",)
TUG_KEYWORDS = ("tug",)
WORKBOAT_KEYWORDS = ("tug", "towing", "craft", "work", "service", "other", "unknown")


@dataclass(frozen=True)
class StudyArea:
    """A circular sea area: centre in degrees and radius in metres."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_m: float = 50.0 * METRES_PER_NM

    def __post_init__(self) -> None:
        if not -80.0 <= self.center_lat <= 80.0:
            raise ValueError("flat-earth boxes are not valid near the poles")
        if self.box()[2] < -180.0 or self.box()[3] > 180.0:
            raise ValueError("study box crosses the antimeridian")

    @property
    def lat_delta(self) -> float:
        return metres_to_lat_degrees(self.radius_m)

    @property
    def lon_delta(self) -> float:
        return metres_to_lon_degrees(self.radius_m, self.center_lat)

    def box(self) -> tuple[float, float, float, float]:
        """(lat_min, lat_max, lon_min, lon_max) of the enclosing flat-earth box."""
        return (
            self.center_lat - self.lat_delta,
            self.center_lat + self.lat_delta,
            self.center_lon - self.lon_delta,
            self.center_lon + self.lon_delta,
        )


def metres_to_lat_degrees(metres: float) -> float:
    return metres / METRES_PER_DEGREE_LAT


def metres_to_lon_degrees(metres: float, at_lat: float) -> float:
    return metres / (METRES_PER_DEGREE_LAT * math.cos(math.radians(at_lat)))


@dataclass(frozen=True)
class PairingRules:
    """Rules that turn two track points into an encounter."""

    pair_box_m: float = 300.0
    bucket_s: int = 60
    # adjacent buckets that may still pair (0: the same minute only)
    bucket_tolerance: int = 0
    # keep pairs with min_heading_diff < |heading_a - heading_b| < 360 - min_heading_diff
    heading_band: bool = True
    min_heading_diff: float = 36.0
    min_combined_sog: float = 14.0
    # role test: asymmetric (A cargo & B workboat, or A tug & B cargo) unless symmetric
    roles: bool = True
    symmetric_roles: bool = False
    hull_margin_m: float = 50.0
    sharp_turn_deg: float = 15.0


@dataclass(frozen=True)
class ReconstructionRules:
    """Rules of the track reconstruction around an encounter."""

    half_window_s: int = 600
    step_s: int = 5
    safety_limit_m: float = 60.0

    @property
    def grid_steps(self) -> int:
        return 2 * self.half_window_s // self.step_s + 1


@dataclass(frozen=True)
class Settings:
    """Everything a job needs to know besides its input tables."""

    area: StudyArea = field(default_factory=StudyArea)
    # keep only reports inside the true circle, not just the enclosing box
    radius_geofence: bool = False
    pairing: PairingRules = field(default_factory=PairingRules)
    reconstruction: ReconstructionRules = field(default_factory=ReconstructionRules)
    # length of the time slices that split one vessel's track for ordered work
    # (previous course, excerpt lookup), so no vessel lands in a single task
    track_chunk_s: int = 3600
    # most rows a side table may have to be broadcast to every task
    broadcast_max_rows: int = 200_000

    def with_pairing(self, **changes) -> "Settings":
        return replace(self, pairing=replace(self.pairing, **changes))


DEFAULT = Settings()
