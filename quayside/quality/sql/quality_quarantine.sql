SELECT suite, record_ref, count(*) AS copies, array_to_string(any_value(broken), ',') AS broken_rules
FROM checked_records
WHERE len(broken) > 0
GROUP BY suite, record_ref
