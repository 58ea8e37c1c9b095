-- Budgets against absolute debit spend per category and fiscal year (2024 or else 2025).
WITH actuals AS (
    SELECT category, CASE WHEN year(txn_date) = 2024 THEN 'FY2024' ELSE 'FY2025' END AS fy,
           sum(abs(amount)) AS actual
    FROM ledger_entries WHERE type = 'debit' GROUP BY ALL
), joined AS (
    SELECT b.department, b.fiscal_year, b.allocated, b.spent, coalesce(a.actual, 0) AS actual
    FROM budget_plan b LEFT JOIN actuals a ON a.category = b.department AND a.fy = b.fiscal_year
)
SELECT department, fiscal_year, allocated AS budget_allocated, spent AS budget_spent,
       CAST(actual AS DECIMAL(24, 2)) AS actual_spend,
       CAST(allocated - actual AS DECIMAL(25, 2)) AS variance,
       CASE WHEN allocated = 0 THEN NULL
            ELSE CAST((2 * CAST(actual * 100 AS HUGEINT) * 1000 + CAST(allocated * 100 AS HUGEINT))
                      // (2 * CAST(allocated * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 10
       END::DECIMAL(30, 1) AS utilization_pct
FROM joined
