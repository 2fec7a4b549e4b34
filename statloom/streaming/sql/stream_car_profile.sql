-- uses: car_profile_report
SELECT measure, n, n_rows - n AS n_missing, mean, std, min, max FROM car_profile_report
