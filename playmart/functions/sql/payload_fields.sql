-- The documented payload fields of each event name; one without a type is an integer.
SELECT
    event_name,
    split_part(field, ':', 1) AS field_name,
    coalesce(nullif(split_part(field, ':', 2), ''), 'int') AS kind
FROM (VALUES
    ('game_started', ['load_time_ms', 'resolution:text', 'fps_target', 'audio_quality:text']),
    ('chapter_started', [
        'chapter_id', 'chapter_name:text', 'location:text', 'weather:text', 'time_of_day:text']),
    ('checkpoint_reached', [
        'chapter_id', 'checkpoint_id:text', 'time_since_chapter_start_seconds',
        'health_percentage:num', 'ammo_count', 'inventory_items']),
    ('enemy_killed', [
        'chapter_id', 'enemy_type:text', 'enemy_name:text', 'weapon_type:text', 'weapon_name:text',
        'damage_dealt', 'headshot:bool', 'distance_meters:num', 'xp_gained', 'stealth_kill:bool']),
    ('player_died', [
        'chapter_id', 'death_reason:text', 'health_at_death', 'time_survived_seconds',
        'last_enemy_type:text', 'location:text', 'death_count_in_chapter']),
    ('item_crafted', [
        'chapter_id', 'item_type:text', 'materials_used:list', 'crafting_time_seconds:num',
        'success:bool', 'workbench_used:bool']),
    ('chapter_completed', [
        'chapter_id', 'completion_time_seconds', 'score', 'collectibles_found', 'deaths_count',
        'enemies_killed', 'accuracy_percentage:num']),
    ('game_closed', [
        'session_duration_seconds', 'reason:text', 'total_deaths', 'total_enemies_killed',
        'chapters_completed', 'achievements_unlocked', 'final_score'])
) AS names (event_name, fields), unnest(fields) AS listed (field)
