SELECT * FROM ${after_deliveries(funnel_sessions)}
