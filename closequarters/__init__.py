"""Close-quarters encounter analytics over ship position reports (AIS) on Spark.

The package cleans and geofences raw reports, derives course and speed changes,
pairs vessels that are near in space and time, verifies each pair by great-circle
distance and hull size, and reconstructs both tracks on a fixed time grid to find
the closest point of approach. Every step is a DataFrame-to-DataFrame function.
"""

from closequarters.config import DEFAULT, PairingRules, ReconstructionRules, Settings, StudyArea

__all__ = ["DEFAULT", "PairingRules", "ReconstructionRules", "Settings", "StudyArea"]
