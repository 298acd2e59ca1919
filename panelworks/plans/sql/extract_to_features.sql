-- uses: accepted_lines as observations, feature_table
SELECT * FROM feature_table
