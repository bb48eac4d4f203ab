-- Fact rows with their commodity and region codes.
SELECT f.*, c.commodity_code, r.region_code
FROM price_facts f
JOIN commodity_dim c ON c.commodity_id = f.commodity_id
JOIN region_dim r ON r.region_id = f.region_id
