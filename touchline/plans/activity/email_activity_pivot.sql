SELECT org_id, season_id, sum(COLUMNS('_sent_today$'))::BIGINT
FROM ${weekly_mail}
JOIN ${address_credits} USING (address)
GROUP BY org_id, season_id
