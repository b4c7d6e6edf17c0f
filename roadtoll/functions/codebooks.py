"""Fixed vocabularies and code books of the crash extracts.

These values must match the coding of the source data exactly, so they are
stated here once, as plain data, and everything else refers to them.
"""

# Body-style spellings that are recoded before any lookup.
BODY_STYLE_RECODE = {"OF SHD": "OF/SHD", "SEDAN": "SED"}

# Body style -> vehicle type description, used to repair 'Not Applicable'.
BODY_STYLE_TO_DESC = {
    "P MVR": "Prime Mover (No of Trailers Unknown)",
    "CONVRT": "Prime Mover (No of Trailers Unknown)",
    "WAGON": "Station Wagon",
    "S WAG": "Station Wagon",
    "TRAY": "Utility",
    "TIPPER": "Heavy Vehicle",
    "SKIP C": "Heavy Vehicle",
    "SED": "Car",
}

# Vehicle type description -> vehicle type code, used to repair type 18.
DESC_TO_TYPE = {
    "Prime Mover (No of Trailers Unknown)": 6,
    "Station Wagon": 2,
    "Utility": 4,
    "Heavy Vehicle": 72,
    "Car": 1,
}

# Placeholder values the repairs look for.
NOT_APPLICABLE_DESC = "Not Applicable"
NOT_APPLICABLE_TYPE = 18

# Vehicle type codes whose occupants sit inside a closed body, and exposed ones.
ENCLOSED_VEHICLE_TYPES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 19, 27, 60, 61, 62, 63, 71, 72]
EXPOSED_VEHICLE_TYPES = [10, 11, 12, 13, 14, 20]

# Fallback enclosure by road-user description when the vehicle type does not decide.
ROAD_USER_ENCLOSURE = {
    "Passengers": 1,
    "Bicyclists": 0,
    "E-scooter Rider": 0,
    "Pedestrians": 0,
    "Motorcyclists": 0,
    "Pillion Passengers": 0,
}

# Helmet or belt codes: worn (protected) and not worn (unprotected).
BELT_WORN_CODES = [1, 3, 6]
BELT_NOT_WORN_CODES = [2, 4, 5, 7, 8]

# Whole-cell texts that mean "missing" in the person extract.
MISSING_TOKENS = ["Unknown", "Not Known", "N/A", "NK"]

# Texts counted as missing-value tokens when profiling raw extracts.
PROFILE_TOKENS = ["Unknown", "Not Known", "N/A", "NK", "NA", "NaN", "nan", "#VALUE!"]

# Weekday names in the coding of the extracts: Sunday is 1, Saturday is 7.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Road geometry codes that are intersections.
INTERSECTION_GEOMETRIES = [1, 2, 3, 4]

# Speed zone codes meaning "not known".
SPEED_SENTINELS = [777, 999]

# Feature vocabularies of the lethality table, in column order.
ACCIDENT_TYPES = [
    "Collision with vehicle",
    "Struck Pedestrian",
    "Struck animal",
    "Collision with a fixed object",
    "collision with some other object",
    "Vehicle overturned (no collision)",
    "Fall from or in moving vehicle",
    "No collision and no object struck",
    "Other accident",
]
ROAD_GEOMETRIES = [
    "Cross intersection",
    "T intersection",
    "Y intersection",
    "Multiple intersection",
    "Not at intersection",
    "Dead end",
    "Road closure",
    "Private property",
    "Unknown",
]
AGE_BANDS = ["13-15", "16-17", "18-21", "22-25", "26-29", "30-39", "40-49", "50-59", "60-64", "65-69", "70+"]
# Alternative spellings folded into a band before shares are taken.
AGE_BAND_ALIASES = {"70": "70+"}
SEXES = ["F", "M", "U"]

# Harm score weights: deaths, serious injuries, other injuries.
SEVERITY_INDEX_WEIGHTS = {"no_persons_killed": 3, "no_persons_inj_2": 2, "no_persons_inj_3": 1}

# Road-user types left out of the hazard clustering: pedestrians, bicyclists, not known.
HAZARD_EXCLUDED_ROAD_USERS = [1, 6, 9]

# Default folding of the nine weighted time clusters into five groups.
DEFAULT_TIME_GROUPS = {0: 0, 6: 0, 1: 1, 4: 1, 2: 2, 5: 2, 7: 2, 3: 3, 8: 4}


def age_band_column(band: str) -> str:
    """Column name of an age band share: '13-15' -> 'age_13_15', '70+' -> 'age_70_plus'."""
    return "age_" + band.replace("+", "_plus").replace("-", "_")
