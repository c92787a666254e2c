-- Frame areas with census and sampled households.
WITH /*current*/
SELECT chsa_number AS chsa, census_households_2021 AS census_hh, sampled_households AS sampled_hh FROM sampling_frame
