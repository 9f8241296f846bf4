-- uses: staged_plays
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level FROM staged_plays GROUP BY ALL
