-- When a session first has an event of some name, from some time on.
SELECT min(event_at)
FROM marks
WHERE ${holds(span, marks)} AND event_name = '$1' AND event_at >= span.$2
