-- uses: leakage_summary, quality_report, source_freshness
SELECT * EXCLUDE (overstatement_pct),
       (SELECT count(*) FROM quality_report WHERE status = 'pass') AS checks_passed,
       (SELECT count(*) FROM quality_report WHERE status = 'warn') AS checks_warned,
       (SELECT count(*) FROM quality_report WHERE status = 'error') AS checks_failed,
       (SELECT count(*) FROM source_freshness WHERE status = 'error') AS stale_feeds,
       (SELECT arg_max(status, list_position(['pass', 'warn', 'error'], status))
        FROM (SELECT status FROM quality_report UNION SELECT status FROM source_freshness)) AS run_status
FROM leakage_summary
