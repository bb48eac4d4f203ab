-- Clustering changes only the layout: the same fact rows.
SELECT * FROM price_facts
