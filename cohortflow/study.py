"""Study schemas, column groups and scoring constants. Plans pass these in so operators stay study-agnostic."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortflow.functions.columns import columns_by_name
from cohortflow.functions.zones import Standard, ZoneRule

ITEMS = [f"pciat_{number:02d}" for number in range(1, 21)]
# Item responses range from 0 to 5.
ITEM_LEVELS = 6

# Each instrument has a season column and these numeric fields, in table order.
INSTRUMENT_FIELDS = {
    "cgas": "score",
    "physical": "bmi height weight waist_circumference diastolic_bp heartrate systolic_bp",
    "endurance": "max_stage time_mins time_sec",
    "fgc": "cu cu_zone gsnd gsnd_zone gsd gsd_zone pu pu_zone srl srl_zone srr srr_zone tl tl_zone",
    "bia": "activity_level_num bmc bmi bmr dee ecw ffm ffmi fmi fat frame_num icw ldm lst smm tbw",
    "paq_a": "total",
    "paq_c": "total",
    "pciat": "01 02 03 04 05 06 07 08 09 10 11 12 13 14 15 16 17 18 19 20 total",
    "sds": "total_raw total_t",
    "internet": "hours",
}
INSTRUMENTS = {
    name: [f"{name}_{field}" for field in fields.split()]
    for name, fields in INSTRUMENT_FIELDS.items()
}

PARTICIPANT_COLUMNS = [
    *("id", "enroll_season", "age", "sex"),
    *(
        column
        for name, columns in INSTRUMENTS.items()
        for column in (f"{name}_season", *columns)
    ),
    "sii",
]
UNLABELLED_COLUMNS = columns_by_name(
    PARTICIPANT_COLUMNS, regex="^pciat_|^sii$", invert=True
)
SEASON_COLUMNS = columns_by_name(PARTICIPANT_COLUMNS, suffix="_season")
MEASURES = [
    column
    for name, columns in INSTRUMENTS.items()
    if name != "pciat"
    for column in columns
]
RAW_PREDICTORS = ["age", "sex", *MEASURES]
SEASONS = ["Winter", "Spring", "Summer", "Fall"]

# Codebook prefixes and field names for the columns between id and sii, in table order.
CODEBOOK_FIELDS = {
    "Basic_Demos": "Enroll_Season Age Sex",
    "CGAS": "Season CGAS_Score",
    "Physical": "Season BMI Height Weight Waist_Circumference Diastolic_BP HeartRate Systolic_BP",
    "Fitness_Endurance": "Season Max_Stage Time_Mins Time_Sec",
    "FGC": "Season "
    + " ".join(
        f"FGC_{test} FGC_{test}_Zone" for test in "CU GSND GSD PU SRL SRR TL".split()
    ),
    "BIA": "Season BIA_Activity_Level_num BIA_BMC BIA_BMI BIA_BMR BIA_DEE BIA_ECW BIA_FFM BIA_FFMI BIA_FMI BIA_Fat"
    " BIA_Frame_num BIA_ICW BIA_LDM BIA_LST BIA_SMM BIA_TBW",
    "PAQ_A": "Season PAQ_A_Total",
    "PAQ_C": "Season PAQ_C_Total",
    "PCIAT": f"Season {' '.join(ITEMS).upper()} PCIAT_Total",
    "SDS": "Season SDS_Total_Raw SDS_Total_T",
    "PreInt_EduHx": "Season computerinternet_hoursday",
}
CODEBOOK_NAMES = dict(
    zip(
        PARTICIPANT_COLUMNS[1:-1],
        (
            f"{prefix}-{field}"
            for prefix, fields in CODEBOOK_FIELDS.items()
            for field in fields.split()
        ),
        strict=True,
    )
)
# Codebook names for renamed sensor columns, followed by the table paths within a source dataset.
SENSOR_NAMES = {
    "x": "X",
    "y": "Y",
    "z": "Z",
    "non_wear_flag": "non-wear_flag",
    "relative_date_pciat": "relative_date_PCIAT",
}
SOURCE_COLUMN_NAMES = CODEBOOK_NAMES | SENSOR_NAMES
COHORT_FILES = {"participants": "train.csv", "new_participants": "test.csv"}
SERIES_FOLDERS = {
    "actigraphy": "series_train.parquet",
    "new_actigraphy": "series_test.parquet",
}

# Reports pack each of these wide column groups into one array column.
PACKED_COLUMNS = {"bia_values": INSTRUMENTS["bia"], "pciat_items": ITEMS}

ACTIVITY_FEATURES = ["mvpa192", "mvpa110", "positive_anglez"]
DERIVED_COLUMNS = [
    "fgc_sr",
    "fgc_sr_zone",
    "paq_total",
    "paq_season",
    "paq_zone",
    "endurance_total_sec",
]

# Dropped during cleaning: inputs to the derived columns, grip strength and the rescaled sleep score.
SUPERSEDED_COLUMNS = columns_by_name(
    PARTICIPANT_COLUMNS,
    prefix=("endurance_time_", "fgc_gs", "fgc_srl", "fgc_srr", "paq_", "sds_total_t"),
)
CLEANED_COLUMNS = [
    *(column for column in PARTICIPANT_COLUMNS if column not in SUPERSEDED_COLUMNS),
    *ACTIVITY_FEATURES,
    *DERIVED_COLUMNS,
]

# Dropped before modelling because they are highly correlated with other columns.
REDUNDANT_COLUMNS = [
    *("fgc_cu_zone", "fgc_pu_zone", "fgc_tl_zone", "endurance_max_stage"),
    *(
        "bia_bmi",
        "bia_bmr",
        "bia_tbw",
        "bia_ecw",
        "bia_ldm",
        "bia_icw",
        "bia_smm",
        "bia_dee",
        "bia_lst",
        "bia_bmc",
    ),
]
REDUCED_COLUMNS = [
    c
    for c in CLEANED_COLUMNS
    if c not in REDUNDANT_COLUMNS and not c.endswith("_season")
]


def predictor_columns(columns: list[str], *, imputable: bool = False) -> list[str]:
    """Return all columns except the ID, outcome and season columns.

    With ``imputable``, also exclude zone columns, which are recomputed rather than imputed.
    """
    exclude_pattern = "^id$|^sii$|^pciat_|_season$" + ("|_zone$" if imputable else "")
    return columns_by_name(columns, regex=exclude_pattern, invert=True)


PREDICTORS = predictor_columns(REDUCED_COLUMNS)

# Endurance time is so sparse that its imputed values degrade models of the questionnaire total.
PREDICTORS_WITHOUT_ENDURANCE = [
    column for column in PREDICTORS if column != "endurance_total_sec"
]

# The most important predictors: seven from the clinic visit and one from the wrist sensor.
CLINIC_FEATURES = [
    "age",
    "physical_height",
    "physical_weight",
    "bia_ffm",
    "fgc_cu",
    "sds_total_raw",
    "internet_hours",
]
KEY_FEATURES = [*CLINIC_FEATURES, "mvpa110"]

CLASSES = [0, 1, 2, 3]
RARE_CLASS = 3
FOLDS = 5
TEST_FRACTION = 0.2
SEED = 7

# Class bin edges for the questionnaire total: standard scoring, with 100 included in the top class, as listed
# in the codebook, and lowered for predictions, which shrink towards the mean.
STANDARD_EDGES = (0, 30, 49, 79, 100)
CLOSED_EDGES = (0, 30, 49, 79, 101)
CODEBOOK_EDGES = (0, 31, 50, 80, 100)
TUNED_EDGES = (0, 27, 39, 79, 100)

# Activity questionnaire cutoffs for classifying children and adolescents as active.
PAQ_CHILD_CUTOFF = 2.73
PAQ_ADOLESCENT_CUTOFF = 2.75

# Passing thresholds for the fitness tests and the activity questionnaire, by sex and age.
MALE, FEMALE = 0, 1
SIT_REACH_THRESHOLDS = (Standard(8, sex=MALE), Standard(9, from_age=5, sex=FEMALE))
BANDED_SIT_REACH_THRESHOLDS = (
    Standard(8, sex=MALE),
    Standard(9, 5, 10, FEMALE),
    Standard(10, 11, 14, FEMALE),
    Standard(12, from_age=15, sex=FEMALE),
)
CURL_UP_THRESHOLDS = (
    Standard(2, to_age=6),
    *Standard.by_age({7: 4, 8: 6, 9: 9, 10: 12, 11: 15}),
    *Standard.by_age({12: 18, 13: 21}, MALE),
    Standard(24, from_age=14, sex=MALE),
    Standard(18, from_age=12, sex=FEMALE),
)
PUSH_UP_THRESHOLDS = (
    Standard(2, to_age=6, sex=MALE),
    Standard(3, to_age=6, sex=FEMALE),
    *Standard.by_age({7: 4, 8: 5, 9: 6}),
    *Standard.by_age({10: 7, 11: 8, 12: 10, 13: 12, 14: 14, 15: 16}, MALE),
    Standard(18, from_age=16, sex=MALE),
    Standard(7, from_age=10, sex=FEMALE),
)
TRUNK_LIFT_THRESHOLDS = (Standard(6, to_age=9), Standard(9, from_age=10))
PAQ_THRESHOLDS = (
    Standard(PAQ_CHILD_CUTOFF, to_age=13),
    Standard(PAQ_ADOLESCENT_CUTOFF, from_age=14),
)

ZONE_RULES = {
    "fgc_sr_zone": ZoneRule("fgc_sr", SIT_REACH_THRESHOLDS),
    "fgc_cu_zone": ZoneRule("fgc_cu", CURL_UP_THRESHOLDS, sexes=(MALE, FEMALE)),
    "fgc_pu_zone": ZoneRule("fgc_pu", PUSH_UP_THRESHOLDS, sexes=(MALE, FEMALE)),
    "fgc_tl_zone": ZoneRule("fgc_tl", TRUNK_LIFT_THRESHOLDS),
    "paq_zone": ZoneRule("paq_total", PAQ_THRESHOLDS),
}

# The study's models compare the activity total with the trunk-lift thresholds.
MODEL_ZONE_RULES = {
    **ZONE_RULES,
    "paq_zone": ZoneRule("paq_total", TRUNK_LIFT_THRESHOLDS),
}


def cohort_schema(columns: list[str]) -> StructType:
    """Build the schema for a participant-level table. IDs are strings, even when they look numeric."""

    def get_column_type(column):
        if column == "id" or column.endswith("_season"):
            return StringType()
        return IntegerType() if column in ("age", "sex", "sii") else DoubleType()

    return StructType(
        [StructField(column, get_column_type(column)) for column in columns]
    )


def _schema(**types) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in types.items()]
    )


SERIES_SCHEMA = _schema(
    id=StringType,
    step=LongType,
    **dict.fromkeys(
        ["x", "y", "z", "enmo", "anglez", "non_wear_flag", "light", "battery_voltage"],
        DoubleType,
    ),
    time_of_day=LongType,
    **dict.fromkeys(["weekday", "quarter", "relative_date_pciat"], IntegerType),
)

SCHEMAS = {
    "participants": cohort_schema(PARTICIPANT_COLUMNS),
    "new_participants": cohort_schema(UNLABELLED_COLUMNS),
    "actigraphy": SERIES_SCHEMA,
    "new_actigraphy": SERIES_SCHEMA,
    "series_files": _schema(file_path=StringType, size_bytes=LongType),
    "intake_lines": _schema(
        line_id=LongType,
        file_name=StringType,
        line_no=IntegerType,
        line_text=StringType,
    ),
    "data_dictionary": _schema(
        **dict.fromkeys(
            [
                "field_name",
                "instrument",
                "description",
                "field_type",
                "allowed_values",
                "value_labels",
            ],
            StringType,
        )
    ),
}

# Maps each cohort to its sensor series table.
SERIES_TABLE_BY_COHORT = {
    "participants": "actigraphy",
    "new_participants": "new_actigraphy",
}
