"""Column expressions: each takes and returns a Spark ``Column`` and runs in codegen."""

from lendwise.functions.text import (
    strip_blanks, tidy_lower, tidy_upper, slug, slug_no_parens, spaced, nan_to_null,
)
from lendwise.functions.parse import parse_term, parse_emp_length, parse_issue_date
from lendwise.functions.features import (
    letter_grade, discretize, monthly_installment, log1p, restore_log1p,
)
