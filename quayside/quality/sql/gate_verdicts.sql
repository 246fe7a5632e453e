SELECT *, bool_and(success) OVER () AS run_allowed
FROM (
    SELECT suite, count(*) AS rule_count, count(*) FILTER (NOT success) AS failed_rules, bool_and(success) AS success
    FROM quality_rule_report
    GROUP BY suite
)
