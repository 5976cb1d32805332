"""Column vocabulary of the loan application register (LAR) record.

Every value here is part of the public record layout or of the lending
metric definitions, so it is stated once and reused by every job.
"""

from __future__ import annotations

# The 99 source columns of a public LAR record line, in file order, with each
# hyphen of the published header written as an underscore.
SOURCE_COLUMNS: tuple[str, ...] = (
    "activity_year", "lei", "derived_msa_md", "state_code", "county_code",
    "census_tract", "conforming_loan_limit", "derived_loan_product_type",
    "derived_dwelling_category", "derived_ethnicity", "derived_race", "derived_sex",
    "action_taken", "purchaser_type", "preapproval", "loan_type", "loan_purpose",
    "lien_status", "reverse_mortgage", "open_end_line_of_credit",
    "business_or_commercial_purpose", "loan_amount", "loan_to_value_ratio",
    "interest_rate", "rate_spread", "hoepa_status", "total_loan_costs",
    "total_points_and_fees", "origination_charges", "discount_points",
    "lender_credits", "loan_term", "prepayment_penalty_term", "intro_rate_period",
    "negative_amortization", "interest_only_payment", "balloon_payment",
    "other_nonamortizing_features", "property_value", "construction_method",
    "occupancy_type", "manufactured_home_secured_property_type",
    "manufactured_home_land_property_interest", "total_units",
    "multifamily_affordable_units", "income", "debt_to_income_ratio",
    "applicant_credit_score_type", "co_applicant_credit_score_type",
    "applicant_ethnicity_1", "applicant_ethnicity_2", "applicant_ethnicity_3",
    "applicant_ethnicity_4", "applicant_ethnicity_5", "co_applicant_ethnicity_1",
    "co_applicant_ethnicity_2", "co_applicant_ethnicity_3", "co_applicant_ethnicity_4",
    "co_applicant_ethnicity_5", "applicant_ethnicity_observed",
    "co_applicant_ethnicity_observed", "applicant_race_1", "applicant_race_2",
    "applicant_race_3", "applicant_race_4", "applicant_race_5", "co_applicant_race_1",
    "co_applicant_race_2", "co_applicant_race_3", "co_applicant_race_4",
    "co_applicant_race_5", "applicant_race_observed", "co_applicant_race_observed",
    "applicant_sex", "co_applicant_sex", "applicant_sex_observed",
    "co_applicant_sex_observed", "applicant_age", "co_applicant_age",
    "applicant_age_above_62", "co_applicant_age_above_62",
    "submission_of_application", "initially_payable_to_institution", "aus_1",
    "aus_2", "aus_3", "aus_4", "aus_5", "denial_reason_1", "denial_reason_2",
    "denial_reason_3", "denial_reason_4", "tract_population",
    "tract_minority_population_percent", "ffiec_msa_md_median_family_income",
    "tract_to_msa_income_percentage", "tract_owner_occupied_units",
    "tract_one_to_four_family_homes", "tract_median_age_of_housing_units",
)

# Columns that identify where a raw line came from.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "source_row")

# Staging keeps every source column except the applicant's race-observed flag.
UNSTAGED_COLUMNS: tuple[str, ...] = ("applicant_race_observed",)
STAGED_SOURCE_COLUMNS: tuple[str, ...] = tuple(
    c for c in SOURCE_COLUMNS if c not in UNSTAGED_COLUMNS
)

# The 33 demographic columns of the applicant-profile hash, in hash order.
PROFILE_HASH_COLUMNS: tuple[str, ...] = (
    "applicant_ethnicity_1", "applicant_ethnicity_2", "applicant_ethnicity_3",
    "applicant_ethnicity_4", "applicant_ethnicity_5", "applicant_ethnicity_observed",
    "co_applicant_ethnicity_1", "co_applicant_ethnicity_2", "co_applicant_ethnicity_3",
    "co_applicant_ethnicity_4", "co_applicant_ethnicity_5",
    "co_applicant_ethnicity_observed",
    "applicant_race_1", "applicant_race_2", "applicant_race_3", "applicant_race_4",
    "applicant_race_5", "co_applicant_race_1", "co_applicant_race_2",
    "co_applicant_race_3", "co_applicant_race_4", "co_applicant_race_5",
    "co_applicant_race_observed",
    "applicant_sex", "co_applicant_sex", "applicant_sex_observed",
    "co_applicant_sex_observed", "applicant_age", "co_applicant_age",
    "applicant_age_above_62", "co_applicant_age_above_62",
    "applicant_credit_score_type", "co_applicant_credit_score_type",
)

# The seven columns of the loan-product key; the first three are required.
LOAN_KEY_COLUMNS: tuple[str, ...] = (
    "loan_type", "loan_purpose", "lien_status", "reverse_mortgage",
    "open_end_line_of_credit", "business_or_commercial_purpose",
    "conforming_loan_limit",
)
LOAN_KEY_REQUIRED: tuple[str, ...] = LOAN_KEY_COLUMNS[:3]

# Tract attributes carried by the geography dimension, with their stored types.
TRACT_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("tract_population", "bigint"),
    ("tract_minority_population_percent", "double"),
    ("ffiec_msa_md_median_family_income", "bigint"),
    ("tract_to_msa_income_percentage", "double"),
    ("tract_owner_occupied_units", "bigint"),
    ("tract_one_to_four_family_homes", "bigint"),
    ("tract_median_age_of_housing_units", "int"),
)

# Ingest scope: activity years and states (postal codes) of the register.
SCOPE_YEARS: tuple[int, ...] = (2023, 2024, 2025)
SCOPE_STATES: tuple[str, ...] = ("CA", "FL", "IL", "NY", "TX")

# Scope states: postal code, two-digit FIPS code and full name.
STATE_FIPS: dict[str, str] = {"CA": "06", "FL": "12", "IL": "17", "NY": "36", "TX": "48"}
STATE_NAMES: dict[str, str] = {
    "CA": "California", "FL": "Florida", "IL": "Illinois", "NY": "New York",
    "TX": "Texas",
}

# Text that a CSV reader treats as missing: the pandas default NA markers plus
# the register's own "Exempt". Matching is exact and case-sensitive.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN",
    "-nan", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    "Exempt",
)

# LEI spellings that mean "no lender identifier" after trimming.
BLANK_LEI_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "nan", "<NA>")

# Ingest rule names in the order they are reported.
INGEST_RULES: tuple[str, ...] = (
    "missing_activity_year", "missing_lei", "invalid_action_taken",
    "invalid_loan_amount",
)

# Outcome codes (action_taken): purchased loans (6) are not applications;
# credit decisions are originations, approvals not accepted and denials.
ACTION_CODES: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8)
PURCHASED_ACTION = 6
DECISION_ACTIONS: tuple[int, ...] = (1, 2, 3)
ORIGINATED_ACTION = 1
DENIED_ACTION = 3
WITHDRAWN_ACTION = 4
INCOMPLETE_ACTION = 5

# Name cache / resolution source label for names taken from filer payloads.
FILER_SOURCE_LABEL = "Official HMDA Data Browser filers API"

# Default year priority when choosing a lender's display name.
NAME_YEAR_PRIORITY: tuple[int, ...] = (2025, 2024, 2023)
