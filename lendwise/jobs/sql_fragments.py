"""Shared pieces of the DuckDB statements that state what the loan jobs return.

The statements run over views named after the input tables; they are used by
the tests as independent statements of each job's result.
"""

# Characters trimmed from both ends of free text: blank, tab, LF, CR, VT, FF.
EDGE_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

RAW_CTE = """raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc,
    CASE WHEN isnan(annual_inc_joint) THEN NULL ELSE annual_inc_joint END AS annual_inc_joint,
    CASE WHEN isnan(avg_cur_bal) THEN NULL ELSE avg_cur_bal END AS avg_cur_bal,
    CASE WHEN isnan(tot_cur_bal) THEN NULL ELSE tot_cur_bal END AS tot_cur_bal,
    CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(funded_amount) THEN NULL ELSE funded_amount END AS funded_amount,
    CASE WHEN isnan(int_rate) THEN NULL ELSE int_rate END AS int_rate)
  FROM loan_extract)"""


def issue_date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') "
            f"THEN try_strptime({expr}, '%d %B %Y')::DATE END")


def letter_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} <= 5 THEN 'A' WHEN {expr} <= 10 THEN 'B' "
            f"WHEN {expr} <= 15 THEN 'C' WHEN {expr} <= 20 THEN 'D' WHEN {expr} <= 25 THEN 'E' "
            f"WHEN {expr} <= 30 THEN 'F' ELSE 'G' END")


def log_sql(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END"


def length_sql(expr: str, under_one: int) -> str:
    return (f"CASE WHEN {expr} = '< 1 year' THEN {under_one} WHEN {expr} = '10+ years' THEN 10 "
            f"ELSE TRY_CAST(regexp_extract({expr}, '([0-9]+)', 1) AS INTEGER) END")


def installment_sql(p: str, rate: str, n: str) -> str:
    r = f"({rate} / 12.0)"
    g = f"pow(1 + {r}, {n})"
    return (f"CASE WHEN {r} = 0 THEN {p} / NULLIF({n}, 0) "
            f"ELSE {p} * {r} * {g} / NULLIF({g} - 1, 0) END")


TIDY_CTE = RAW_CTE + f""",
tidy AS (
  SELECT * REPLACE (
    trim(lower(emp_title), {EDGE_WS}) AS emp_title,
    CASE WHEN trim(lower(type), {EDGE_WS}) = 'joint app' THEN 'joint' ELSE trim(lower(type), {EDGE_WS}) END AS type,
    trim(lower(description), {EDGE_WS}) AS description,
    trim(upper(home_ownership), {EDGE_WS}) AS home_ownership,
    TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term,
    {issue_date_sql('issue_date')} AS issue_date)
  FROM raw)"""

# Title fill by (grade, home ownership), then length fill by (filled title, income).
FILLED_CTE = TIDY_CTE + """,
title_counts AS (SELECT grade, home_ownership, emp_title, count(*) AS n FROM tidy
                 WHERE emp_title IS NOT NULL GROUP BY ALL),
title_group AS (SELECT grade, home_ownership, emp_title AS m FROM (
                  SELECT *, row_number() OVER (PARTITION BY grade, home_ownership ORDER BY n DESC, emp_title) AS rn
                  FROM title_counts WHERE grade IS NOT NULL AND home_ownership IS NOT NULL) WHERE rn = 1),
title_all AS (SELECT emp_title AS m FROM (SELECT emp_title, sum(n) AS n FROM title_counts GROUP BY 1)
              ORDER BY n DESC, emp_title LIMIT 1),
titled AS (SELECT t.* REPLACE (coalesce(t.emp_title, g.m, (SELECT m FROM title_all)) AS emp_title)
           FROM tidy t LEFT JOIN title_group g ON t.grade = g.grade AND t.home_ownership = g.home_ownership),
rate_group AS (SELECT grade, avg(int_rate) AS m FROM titled WHERE int_rate IS NOT NULL AND grade IS NOT NULL GROUP BY 1),
len_counts AS (SELECT emp_title, annual_inc, emp_length, count(*) AS n FROM titled
               WHERE emp_length IS NOT NULL GROUP BY ALL),
len_group AS (SELECT emp_title, annual_inc, emp_length AS m FROM (
                SELECT *, row_number() OVER (PARTITION BY emp_title, annual_inc ORDER BY n DESC, emp_length) AS rn
                FROM len_counts WHERE emp_title IS NOT NULL AND annual_inc IS NOT NULL) WHERE rn = 1),
len_all AS (SELECT emp_length AS m FROM (SELECT emp_length, sum(n) AS n FROM len_counts GROUP BY 1)
            ORDER BY n DESC, emp_length LIMIT 1),
filled AS (SELECT t.* REPLACE (
             coalesce(t.int_rate, r.m) AS int_rate,
             coalesce(t.annual_inc_joint, t.annual_inc) AS annual_inc_joint,
             coalesce(t.emp_length, l.m, (SELECT m FROM len_all)) AS emp_length)
           FROM titled t LEFT JOIN rate_group r ON t.grade = r.grade
           LEFT JOIN len_group l ON t.emp_title = l.emp_title AND t.annual_inc = l.annual_inc)"""

CLEAN_CTE = FILLED_CTE + f""",
clean AS (SELECT * REPLACE (
            {length_sql('emp_length', 0)} AS emp_length,
            CASE WHEN home_ownership = 'ANY' THEN 'OTHER' ELSE home_ownership END AS home_ownership,
            {log_sql('annual_inc')} AS annual_inc,
            {log_sql('annual_inc_joint')} AS annual_inc_joint,
            {log_sql('avg_cur_bal')} AS avg_cur_bal,
            {log_sql('tot_cur_bal')} AS tot_cur_bal), annual_inc AS annual_inc_currency
          FROM filled)"""

CLEAN_COLUMNS_SQL = ("loan_id, customer_id, emp_title, emp_length, home_ownership, annual_inc, annual_inc_joint, "
                     "verification_status, zip_code, addr_state, avg_cur_bal, tot_cur_bal, loan_status, "
                     "loan_amount, state, funded_amount, term, int_rate, grade, issue_date, pymnt_plan, type, "
                     "purpose, description")

CLEANING_LOOKUP_PART = f"""cleaning_lookup AS (
  SELECT 'emp_length' AS "column", '< 1 year' AS original, '0' AS imputed
  WHERE EXISTS (SELECT 1 FROM raw WHERE emp_length = '< 1 year')
  UNION ALL SELECT 'emp_length', '10+ years', '10'
  WHERE EXISTS (SELECT 1 FROM raw WHERE emp_length = '10+ years')
  UNION ALL SELECT 'home_ownership', 'ANY', 'OTHER'
  WHERE EXISTS (SELECT 1 FROM raw WHERE trim(upper(home_ownership), {EDGE_WS}) = 'ANY'))"""
CLEANING_LOOKUP_CTE = RAW_CTE + ",\n" + CLEANING_LOOKUP_PART

ENCODING_LOOKUP_PART = f"""label_values AS (
  SELECT DISTINCT 'addr_state' AS "column", addr_state AS v FROM raw WHERE addr_state IS NOT NULL
  UNION SELECT DISTINCT 'state', state FROM raw WHERE state IS NOT NULL
  UNION SELECT DISTINCT 'letter_grade', {letter_sql('grade')} FROM raw WHERE grade IS NOT NULL),
encoding_lookup AS (
  SELECT * FROM cleaning_lookup
  UNION ALL SELECT 'grade', CAST(g AS VARCHAR), {letter_sql('g')} FROM range(1, 36) t(g)
  UNION ALL SELECT "column", v, CAST(row_number() OVER (PARTITION BY "column" ORDER BY v) - 1 AS VARCHAR)
  FROM label_values)"""
ENCODING_LOOKUP_CTE = CLEANING_LOOKUP_CTE + ",\n" + ENCODING_LOOKUP_PART

# The serving table's indicator levels, per source.
SERVING_LEVEL_SQL = {
    "home_ownership": ["other", "own", "rent"],
    "verification_status": ["source_verified", "verified"],
    "purpose": ["credit_card", "debt_consolidation", "home_improvement", "house", "major_purchase", "medical",
                "moving", "other", "renewable_energy", "small_business", "vacation", "wedding"],
    "type": ["individual", "joint"],
    "loan_status": ["current", "default", "fully_paid", "in_grace_period", "late_16_30_days",
                    "late_31_120_days"],
}


def indicator_sql(src: str, level: str, keep_parens: bool = False) -> str:
    chars = "' -'" if keep_parens else "' -()'"
    return f"coalesce(translate(lower({src}), {chars}, '__') = '{level}', false)"


SERVING_CTE = CLEAN_CTE + ",\n" + CLEANING_LOOKUP_PART + ",\n" + ENCODING_LOOKUP_PART + f""",
serving AS (
  SELECT c.loan_id, c.customer_id, c.emp_title, c.emp_length, c.annual_inc, c.annual_inc_joint, c.zip_code,
    c.addr_state, c.avg_cur_bal, c.tot_cur_bal, {log_sql('c.loan_amount')} AS loan_amount, c.state,
    {log_sql('c.funded_amount')} AS funded_amount, c.term, c.int_rate, c.grade, c.issue_date, c.pymnt_plan,
    c.description, CAST(month(c.issue_date) AS INTEGER) AS month_number,
    c.annual_inc_currency >= c.loan_amount AS salary_can_cover,
    {letter_sql('c.grade')} AS letter_grade,
    {log_sql(installment_sql('c.loan_amount', 'c.int_rate', 'c.term'))} AS installment_per_month,
    coalesce(TRY_CAST(a.imputed AS INTEGER), -1) AS addr_state_encoded,
    coalesce(TRY_CAST(s.imputed AS INTEGER), -1) AS state_encoded,
    coalesce(TRY_CAST(l.imputed AS INTEGER), -1) AS letter_grade_encoded,
    {", ".join(f"{indicator_sql('c.' + src, lvl)} AS {src}_{lvl}" for src, lvls in SERVING_LEVEL_SQL.items() for lvl in lvls)}
  FROM clean c
  LEFT JOIN encoding_lookup a ON a."column" = 'addr_state' AND a.original = c.addr_state
  LEFT JOIN encoding_lookup s ON s."column" = 'state' AND s.original = c.state
  LEFT JOIN encoding_lookup l ON l."column" = 'letter_grade' AND l.original = {letter_sql('c.grade')})"""
