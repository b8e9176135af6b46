"""DataFrame operators: ``(df, column, ...) -> DataFrame``, all lazy and built from built-in Spark expressions."""

from veil.operators.generalize import (
    bin_custom,
    bin_fixed_width,
    categorize_text,
    random_round,
    round_values,
    top_bottom_code,
)
from veil.operators.prepare import (
    cast_column,
    column_name_case,
    conditional_column,
    distinct_by,
    distinct_rows,
    drop_columns,
    drop_missing,
    filter_contains,
    filter_rows,
    group_row_number,
    reformat_datetime,
    rename_columns,
    replace_value,
    row_id,
    select_columns,
    sort_rows,
)
from veil.operators.preview import preview_before_after, preview_json, preview_verdict, preview_verdict_json
from veil.operators.privacy import (
    KAnonymity,
    LDiversity,
    NumericTCloseness,
    TCloseness,
    bucketize_distinct,
    class_size_profile,
    class_sizes,
    evaluate_models,
    k_anonymity,
    l_diversity,
    set_uniqueness,
    split_verdict,
    t_closeness,
    t_closeness_numeric,
)
from veil.operators.pseudonymize import (
    decrypt_column,
    encrypt_column,
    fpe_decrypt,
    fpe_encrypt,
    hash_column,
    hash_composite_key,
)
from veil.operators.randomize import perturb_constant, permute_column, permute_within_group, random_string
from veil.operators.ranking import with_position, with_running_total
from veil.operators.statistics import replace_range_with_statistic, replace_with_statistic
from veil.operators.suppress import (
    blank_outlier_cells,
    drop_outlier_rows,
    mask_chars,
    remove_chars,
    remove_tokens,
    suppress_column,
)

__all__ = [name for name in dir() if not name.startswith("_")]
