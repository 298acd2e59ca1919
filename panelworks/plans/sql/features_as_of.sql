-- uses: observations_as_of as vintage, vintage_features
SELECT * FROM vintage_features
