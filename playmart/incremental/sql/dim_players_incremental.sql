SELECT * FROM ${after_deliveries(dim_players)}
