SELECT path, l.* FROM silver_locations l JOIN bronze_landing USING (file_id)
