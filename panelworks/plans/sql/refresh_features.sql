-- uses: merge_revisions as vintage, vintage_features
SELECT * FROM vintage_features
