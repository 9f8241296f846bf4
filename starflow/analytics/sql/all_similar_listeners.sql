-- Every qualifying pair. The job may miss a few of them.
-- uses: play_facts
WITH libraries AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS songs FROM (SELECT DISTINCT user_id, song_id FROM play_facts)
    QUALIFY songs >= 10
)
SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
    count(*) / (a.songs + b.songs - count(*)) AS similarity
FROM libraries a JOIN libraries b ON a.song_id = b.song_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs
HAVING similarity >= 0.5
