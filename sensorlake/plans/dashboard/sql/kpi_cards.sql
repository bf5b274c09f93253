SELECT * FROM kpi_cards
