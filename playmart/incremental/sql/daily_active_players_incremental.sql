SELECT * FROM ${after_deliveries(daily_active_players)}
