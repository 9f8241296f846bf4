-- uses: play_facts
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions FROM (
        SELECT DISTINCT song_id, session_id FROM play_facts
    )
), pairs AS (
    SELECT
        a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.session_id = b.session_id AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT
    song_id, (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id))::INTEGER AS rank,
    other_song_id, shared_sessions, similarity
FROM pairs
QUALIFY rank <= 10
