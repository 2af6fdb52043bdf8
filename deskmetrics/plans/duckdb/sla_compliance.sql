SELECT round_even((avg(overall_sla_met) FILTER (WHERE status = 'Resolved')) * 10000, 0) / 100 AS sla_compliance_pct FROM clean_tickets
