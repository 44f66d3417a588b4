"""DDL schemas for the warehouse tables."""

from schemewatch.filings import SUBMISSION_SCHEMA

_PERIOD_FIELDS = "referenceperiodyear bigint, referenceperiod string"
_MITIGATION_FIELDS = "regulatory_mitigation bigint, onsite_mitigation bigint"
_OUTCOME_FIELDS = "file_name string, status string, status_code string, suffix string, reason string, routed_name string, area string"
_SHEET_ROW_FIELDS = "submission_id bigint, sheet_no int, row_no int, headers array<string>, cells array<string>"

ARRIVAL = "submission_id bigint, file_path string, received_at timestamp_ntz"
PARSED_WORKBOOK = (
    f"{SUBMISSION_SCHEMA}, sheet_no int, row_no int, cells array<string>, part string"
)
FIELD_RULES = "line_no bigint, dataset_code string, field_name string, rule_text string"
MANDATORY_FIELDS = (
    "line_no bigint, dataset_code string, field_name string, error_code int"
)

ROUTED_WORKBOOK = (
    f"{SUBMISSION_SCHEMA}, fingerprint string, data_rows bigint, sound boolean, columns_collide boolean, "
    "sheets_missing_fields array<int>, sheets_with_wrong_entity array<int>, rules_version int, "
    f"rules_used boolean, reported boolean, {_OUTCOME_FIELDS}"
)
ERROR_REPORT = (
    f"{_SHEET_ROW_FIELDS}, report_sheet string, entity_id string, common_id string, error_code string, "
    "error_description string, sheet string"
)
REWORKED_ROW = f"{_SHEET_ROW_FIELDS}, dataset_code string, null_values int, added_columns array<string>, dataset string"
RETURNED_SHEET = (
    "submission_id bigint, sheet_no int, area string, routed_name string, reason string, report_sheet string, "
    "file_path string"
)
STAGE_COLUMN = "table_name string, column_name string, column_type string"
STAGED_BATCH = (
    f"dataset string, entity_id string, {_PERIOD_FIELDS}, time_added_to_db timestamp_ntz, load_tick bigint, "
    "rows bigint, first_row_id bigint, last_row_id bigint"
)
STAGED_SHEET = (
    "submission_id bigint, sheet_no int, sheet_name string, headers array<string>, width int, "
    "time_added_to_db timestamp_ntz"
)
LEDGER = (
    "submission_id bigint, file_name string, created_at timestamp_ntz, modified_at timestamp_ntz, "
    "sheet_names array<string>, first_five_columns array<string>, data_rows bigint, fingerprint string"
)
REGISTER_SNAPSHOT = "table_names array<string>"
JOB_LOG = (
    "run_id string, submission_id bigint, file_name string, original_path string, status string, "
    "status_code string, reason string, current_path string, logged_at timestamp_ntz"
)
MASTER_LOG = (
    "run_id string, submission_id bigint, file_name string, original_path string, validation_status string, "
    "validation_code string, stage_status string, stage_code string, current_path string, "
    "validated_at timestamp_ntz, staged_at timestamp_ntz"
)


def _build_result_schema(value_type: str) -> str:
    return (
        "result_id bigint, calculation_id bigint, calculated_at timestamp_ntz, result_kind string, entity_id string, "
        f"indicator_id string, {_PERIOD_FIELDS}, raw_value {value_type}, {_MITIGATION_FIELDS}"
    )


RESULT_HISTORY = _build_result_schema("decimal(24,6)")
RESULT = _build_result_schema("decimal(38,6)")
CALCULATION = "calculation_id bigint, calculated_at timestamp_ntz, run_id string"
CALCULATION_INPUTS = (
    "run_id string, stage_loads array<string>, register_run_id string, reporting_year bigint, "
    "reporting_label string, indicator_ids array<string>"
)
_RESULT_OUTCOME_STRUCT = (
    "struct<referenceperiodyear:bigint,referenceperiod:string,raw_value:decimal(38,6),"
    "regulatory_mitigation:bigint,onsite_mitigation:bigint>"
)
REPLAY_DIFFERENCE = (
    "run_id string, calculation_id bigint, entity_id string, indicator_id string, "
    f"stored {_RESULT_OUTCOME_STRUCT}, recomputed {_RESULT_OUTCOME_STRUCT}"
)
ASSESSMENT = (
    f"calculation_id bigint, entity_id string, subject string, indicator_id string, scored boolean, {_PERIOD_FIELDS}, "
    "metric double, score int, reason string, figures array<struct<label:string,value:string>>"
)
EVIDENCE = f"calculation_id bigint, entity_id string, indicator_id string, {_PERIOD_FIELDS}, label string, value string"
LINEAGE = (
    "calculation_id bigint, dataset string, row_id bigint, entity_id string, indicator_ids array<string>, "
    f"reportcode string, entityname string, {_PERIOD_FIELDS}, time_added_to_db timestamp_ntz"
)
BUSINESS_ENTITY = "entity_id string, entity_name string, scheme_type_key bigint"

_STORED_SCORE_STRUCT = (
    "struct<calculation_id:bigint,result_id:bigint,referenceperiodyear:bigint,referenceperiod:string,"
    "score:decimal(24,6)>"
)
LATEST_SCORE = (
    f"result_kind string, entity_id string, indicator_id string, latest {_STORED_SCORE_STRUCT}, previous {_STORED_SCORE_STRUCT}, "
    "version bigint"
)

MART_LOAD = "run_id string, valid_invalid string, finished_at timestamp_ntz"
RISK_CATEGORY = "risk_category_id string, risk_category_name string, category_weight decimal(3,2), loaded_at timestamp_ntz"
RISK = (
    "kri_id string, kri_name string, risk_category_id string, kri_weight decimal(4,2), measure string, "
    "loaded_at timestamp_ntz"
)
IMPACT_FACTOR = (
    "impact_factor_id int, impact_value int, assets_from decimal(3,2), assets_to decimal(3,2), "
    "members_from decimal(3,2), members_to decimal(3,2), risk_from int, risk_to int, loaded_at timestamp_ntz"
)
SCHEME = (
    "scheme_id string, scheme_name string, scheme_type_code string, trustee_id string, custodian_id string, "
    "fund_manager_id string"
)
TRUSTEE = "trustee_id string, trustee_name string"
SCHEME_TYPE = (
    "scheme_type_key bigint, scheme_type_code string, tier_type int, scheme_type_weight decimal(4,3), "
    "loaded_at timestamp_ntz"
)
FACT = (
    "result_id bigint, calculation_id bigint, calc_date date, valid_invalid string, entity_id string, "
    f"indicator_id string, {_PERIOD_FIELDS}, fact_value decimal(38,6), {_MITIGATION_FIELDS}"
)
STATISTIC_TOTAL = (
    "calculation_id bigint, indicator_id string, results bigint, total_value decimal(30,2), calc_date date, "
    f"valid_invalid string, {_PERIOD_FIELDS}"
)
PARAMETER_SNAPSHOT = (
    "calculation_id bigint, scheme_type_code string, kri_id string, risk_category_id string, "
    "scheme_type_weight decimal(4,3), impact_factor_id int, impact_factor_loaded_at timestamp_ntz, "
    "scheme_type_loaded_at timestamp_ntz, risk_category_loaded_at timestamp_ntz, risk_loaded_at timestamp_ntz"
)
