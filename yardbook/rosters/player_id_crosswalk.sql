WITH claims AS (
    SELECT provider, provider_id, gsis_id, count(DISTINCT season) AS seasons
    FROM rosters UNPIVOT (provider_id FOR provider IN (
        espn_id, sportradar_id, yahoo_id, rotowire_id, pff_id, pfr_id, fantasy_data_id, sleeper_id,
        esb_id
    ))
    WHERE gsis_id IS NOT NULL AND provider_id <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY provider, provider_id) AS candidates
FROM claims
QUALIFY row_number() OVER (PARTITION BY provider, provider_id ORDER BY seasons DESC, gsis_id) = 1
