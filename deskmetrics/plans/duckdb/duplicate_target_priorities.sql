SELECT priority, CAST(count(*) AS BIGINT) AS occurrences FROM sla_targets GROUP BY priority HAVING count(*) > 1
