WITH played AS (
    SELECT userid AS user_id, min(ts) AS free_play_ts
    FROM staging_events
    WHERE userid IS NOT NULL AND page = 'NextSong' AND level = 'free'
    GROUP BY userid
), offered AS (
    SELECT played.*, min(ts) AS offer_ts
    FROM played LEFT JOIN staging_events ON userid = user_id AND page = 'Upgrade' AND ts >= free_play_ts
    GROUP BY ALL
), confirmed AS (
    SELECT offered.*, min(ts) AS confirm_ts
    FROM offered LEFT JOIN staging_events ON userid = user_id AND page = 'ConfirmUpgrade' AND ts >= offer_ts
    GROUP BY ALL
), paid AS (
    SELECT confirmed.*, min(ts) AS paid_play_ts
    FROM confirmed
    LEFT JOIN staging_events ON userid = user_id AND page = 'NextSong' AND level = 'paid' AND ts >= confirm_ts
    GROUP BY ALL
)
SELECT *, list_count([free_play_ts, offer_ts, confirm_ts, paid_play_ts])::INTEGER AS steps_reached FROM paid
