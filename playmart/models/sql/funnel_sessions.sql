WITH unrounded AS (
    SELECT
        platform, country_code, difficulty_selected, session_start_at::DATE AS session_date,
        count(DISTINCT session_id) AS total_sessions,
        sum(COLUMNS('has_(.+)'))::BIGINT AS 'sessions_with_\1',
        100 * sum(COLUMNS('has_(.+)')) / nullif(count(DISTINCT session_id), 0) AS 'percent_\1',
        mean(COLUMNS('(.+)_count')) AS 'mean_\1',
        mean(session_duration_minutes) AS mean_minutes
    FROM ${session_step_flags} LEFT JOIN ${stg_players} USING (player_id)
    GROUP BY ALL
)
SELECT
    platform, country_code, difficulty_selected, session_date, total_sessions,
    COLUMNS('sessions_with_.+'),
    ${two_decimals(percent_game_started)} AS game_started_rate_pct,
    ${two_decimals(percent_chapter_started)} AS chapter_started_rate_pct,
    ${two_decimals(percent_checkpoint_reached)} AS checkpoint_reached_rate_pct,
    ${two_decimals(percent_chapter_completed)} AS chapter_completed_rate_pct,
    ${two_decimals(mean_chapters_started)} AS avg_chapters_started,
    ${two_decimals(mean_checkpoints_reached)} AS avg_checkpoints_reached,
    ${two_decimals(mean_chapters_completed)} AS avg_chapters_completed,
    ${two_decimals(mean_minutes)} AS avg_session_duration_minutes
FROM unrounded
