"""Declared schemas of the input tables. IDs are bigint, categorical columns are string, and measures are double."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

APPLICANT_ID = "sk_id_curr"
BUREAU_CREDIT_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
LABEL = "target"

TRAINING_TABLE = "application_train"
SCORING_TABLE = "application_test"
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

# Measures of the applicant's building. Each has an average, a mode and a median column.
_BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances floorsmax
    floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()


def _id_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


_APPLICATION_FIELDS = [
    *_string_fields(
        "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty"
    ),
    *_double_fields(
        "cnt_children",
        "amt_income_total",
        "amt_credit",
        "amt_annuity",
        "amt_goods_price",
    ),
    *_string_fields(
        "name_type_suite",
        "name_income_type",
        "name_education_type",
        "name_family_status",
        "name_housing_type",
    ),
    *_double_fields(
        "region_population_relative",
        "days_birth",
        "days_employed",
        "days_registration",
        "days_id_publish",
    ),
    *_double_fields("own_car_age"),
    *_double_fields(
        "flag_mobil",
        "flag_emp_phone",
        "flag_work_phone",
        "flag_cont_mobile",
        "flag_phone",
        "flag_email",
    ),
    *_string_fields("occupation_type"),
    *_double_fields(
        "cnt_fam_members", "region_rating_client", "region_rating_client_w_city"
    ),
    *_string_fields("weekday_appr_process_start"),
    *_double_fields("hour_appr_process_start"),
    *_double_fields(
        "reg_region_not_live_region",
        "reg_region_not_work_region",
        "live_region_not_work_region",
    ),
    *_double_fields(
        "reg_city_not_live_city", "reg_city_not_work_city", "live_city_not_work_city"
    ),
    *_string_fields("organization_type"),
    *_double_fields("ext_source_1", "ext_source_2", "ext_source_3"),
    *_double_fields(
        *(
            f"{measure}_{stat}"
            for stat in ("avg", "mode", "medi")
            for measure in _BUILDING_MEASURES
        )
    ),
    *_string_fields("fondkapremont_mode", "housetype_mode"),
    *_double_fields("totalarea_mode"),
    *_string_fields("wallsmaterial_mode", "emergencystate_mode"),
    *_double_fields(
        *(
            f"{prefix}_{days}_cnt_social_circle"
            for days in (30, 60)
            for prefix in ("obs", "def")
        )
    ),
    *_double_fields("days_last_phone_change"),
    *_double_fields(*(f"flag_document_{number}" for number in range(2, 22))),
    *_double_fields(
        *(
            f"amt_req_credit_bureau_{period}"
            for period in ("hour", "day", "week", "mon", "qrt", "year")
        )
    ),
]

APPLICATION_SCHEMA = StructType(_id_fields(APPLICANT_ID) + _APPLICATION_FIELDS)
LABELLED_APPLICATION_SCHEMA = StructType(
    [*_id_fields(APPLICANT_ID), StructField(LABEL, IntegerType()), *_APPLICATION_FIELDS]
)

SCHEMAS = {
    TRAINING_TABLE: LABELLED_APPLICATION_SCHEMA,
    SCORING_TABLE: APPLICATION_SCHEMA,
    "bureau": StructType(
        _id_fields(BUREAU_CREDIT_ID, APPLICANT_ID)
        + _string_fields("credit_active", "credit_currency")
        + _double_fields(
            "days_credit",
            "credit_day_overdue",
            "days_credit_enddate",
            "amt_credit_max_overdue",
        )
        + _double_fields(
            "cnt_credit_prolong",
            "amt_credit_sum",
            "amt_credit_sum_debt",
            "amt_credit_sum_limit",
        )
        + _double_fields("amt_credit_sum_overdue")
        + _string_fields("credit_type")
        + _double_fields("days_credit_update", "amt_annuity")
    ),
    "bureau_balance": StructType(
        _id_fields(BUREAU_CREDIT_ID)
        + _double_fields("months_balance")
        + _string_fields("status")
    ),
    "previous_application": StructType(
        _id_fields(PREVIOUS_LOAN_ID, APPLICANT_ID)
        + _string_fields("name_contract_type")
        + _double_fields(
            "amt_annuity",
            "amt_application",
            "amt_credit",
            "amt_down_payment",
            "amt_goods_price",
        )
        + _string_fields("weekday_appr_process_start")
        + _double_fields("hour_appr_process_start")
        + _string_fields("flag_last_appl_per_contract")
        + _double_fields("rate_down_payment")
        + _string_fields("name_cash_loan_purpose", "name_contract_status")
        + _double_fields("days_decision")
        + _string_fields(
            "name_payment_type",
            "code_reject_reason",
            "name_type_suite",
            "name_client_type",
        )
        + _string_fields(
            "name_goods_category",
            "name_portfolio",
            "name_product_type",
            "channel_type",
            "name_seller_industry",
        )
        + _double_fields("cnt_payment")
        + _string_fields("name_yield_group", "product_combination")
        + _double_fields(
            "days_first_drawing",
            "days_first_due",
            "days_last_due_1st_version",
            "days_last_due",
        )
        + _double_fields("days_termination")
    ),
    "pos_cash_balance": StructType(
        _id_fields(PREVIOUS_LOAN_ID, APPLICANT_ID)
        + _double_fields("months_balance")
        + _string_fields("name_contract_status")
        + _double_fields("sk_dpd", "sk_dpd_def")
    ),
    "installments_payments": StructType(
        _id_fields(PREVIOUS_LOAN_ID, APPLICANT_ID)
        + _double_fields(
            "num_instalment_version",
            "num_instalment_number",
            "days_instalment",
            "days_entry_payment",
        )
        + _double_fields("amt_instalment", "amt_payment")
    ),
    "credit_card_balance": StructType(
        _id_fields(PREVIOUS_LOAN_ID, APPLICANT_ID)
        + _double_fields("months_balance", "amt_balance", "amt_credit_limit_actual")
        + _double_fields("amt_drawings_atm_current", "amt_drawings_current")
        + _double_fields("amt_drawings_other_current", "amt_drawings_pos_current")
        + _double_fields(
            "amt_inst_min_regularity",
            "amt_payment_current",
            "amt_payment_total_current",
        )
        + _double_fields(
            "amt_receivable_principal", "amt_recivable", "amt_total_receivable"
        )
        + _double_fields("cnt_drawings_atm_current", "cnt_drawings_current")
        + _double_fields(
            "cnt_drawings_other_current",
            "cnt_drawings_pos_current",
            "cnt_instalment_mature_cum",
        )
        + _string_fields("name_contract_status")
        + _double_fields("sk_dpd", "sk_dpd_def")
    ),
    "entry_files": StructType(
        [
            *_id_fields("file_id"),
            *_string_fields("file_name"),
            StructField("sent_at", TimestampType()),
            *_string_fields("content"),
        ]
    ),
    "model_nodes": StructType(
        [
            StructField("node_id", LongType()),
            StructField("model_name", StringType()),
            StructField("tree_id", LongType()),
            StructField("node_no", IntegerType()),
            StructField("is_leaf", BooleanType()),
            StructField("feature", StringType()),
            StructField("threshold", DoubleType()),
            StructField("missing_left", BooleanType()),
            StructField("gain", DoubleType()),
            StructField("leaf_value", DoubleType()),
            StructField("train_rows", LongType()),
        ]
    ),
}


def double_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, DoubleType)]


def string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
