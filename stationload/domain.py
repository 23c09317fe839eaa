"""Domain constants: years, day types, slots, line codes and crowding levels."""

# The fact table covers these two years. Models train on the first and are evaluated on the second.
TRAIN_YEAR = 2023
TEST_YEAR = 2024
FACT_YEARS = (TRAIN_YEAR, TEST_YEAR)

# Day types in calendar order. TWT is Tuesday to Thursday; before 2023, MTT was Monday to Thursday.
DAY_TYPES = ("MON", "TWT", "FRI", "SAT", "SUN")
WORKING_DAY_TYPES = ("MON", "TWT", "FRI")

# Spanish weekday names accepted in requests, Monday first, mapped to day types.
DAY_NAMES = {
    "lunes": "MON",
    "martes": "TWT",
    "miercoles": "TWT",
    "jueves": "TWT",
    "viernes": "FRI",
    "sabado": "SAT",
    "domingo": "SUN",
}

# The service day starts at 05:00, so its last five hours are the night period.
FIRST_HOUR = 5
SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR
DAYTIME_SLOTS = (24 - FIRST_HOUR) * SLOTS_PER_HOUR

# Working-day peak windows in minutes after midnight, end exclusive: 07:00-09:30, 17:00-19:30.
PEAK_WINDOWS = ((420, 570), (1020, 1170))


def _slot_start(index: int) -> str:
    hour, minute = divmod(FIRST_HOUR * 60 + index * SLOT_MINUTES, 60)
    return f"{hour % 24:02d}{minute:02d}"


# Slot labels ('0500-0515') and the matching table columns ('q0500_0515') in service-day order.
SLOT_LABELS = tuple(
    f"{_slot_start(i)}-{_slot_start(i + 1)}" for i in range(SLOTS_PER_DAY)
)
SLOT_COLUMNS = tuple("q" + label.replace("-", "_") for label in SLOT_LABELS)

# The operator's own lines and the rail modes that count towards num_lines and num_modes.
LINE_CODES = tuple(
    "BAK CEN DIS JUB HAM MET NOR PIC VIC WAC DLR EZL NLL ELL WEL GOB URL WAG TRM".split()
)
MODE_CODES = ("u", "d", "o", "e")

# Crowding levels from low to saturated, and the label for a station without thresholds.
LEVELS = ("Bajo", "Medio", "Alto", "Saturado")
UNKNOWN_LEVEL = "Desconocido"

# Crowding thresholds in passengers per slot, used when a station's quartiles are uninformative.
FALLBACK_CUTS = (5, 20, 80)

# Passengers per slot corresponding to a score of 1.
SCORE_SCALE = 6000

# Defaults for requests that omit the day or hour.
DEFAULT_DAY = "TWT"
DEFAULT_HOUR = "12"
