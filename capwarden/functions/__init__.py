"""Column-level cleaning rules, all built from JVM-side Spark expressions."""

from capwarden.functions.cleaning import (
    NO_REPORT, UNCATEGORIZED, CUTOFF_PREFIX, DECIMAL_PATTERN, age_days, clean_cutoff_text, date_form,
    fill_default, freshness_bucket, lenient_date, lenient_int, normalize_text, parent_code,
    reject_reasons, row_to_json, strip_outer, units_outcome, fold_accents,
)
