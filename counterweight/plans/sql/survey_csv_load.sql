-- One typed row for every data line that is not blank.
SELECT bigints[1] AS response_id,
       fields[2] AS had_heart_attack,
       fields[3] AS sex,
       fields[4] AS general_health,
       fields[5] AS physical_activities,
       fields[6] AS had_angina,
       fields[7] AS had_stroke,
       fields[8] AS had_asthma,
       fields[9] AS had_skin_cancer,
       fields[10] AS had_copd,
       fields[11] AS had_depressive_disorder,
       fields[12] AS had_kidney_disease,
       fields[13] AS had_arthritis,
       fields[14] AS had_diabetes,
       fields[15] AS deaf_or_hard_of_hearing,
       fields[16] AS blind_or_vision_difficulty,
       fields[17] AS difficulty_concentrating,
       fields[18] AS difficulty_walking,
       fields[19] AS difficulty_dressing_bathing,
       fields[20] AS difficulty_errands,
       fields[21] AS smoker_status,
       fields[22] AS e_cigarette_usage,
       fields[23] AS race_ethnicity_category,
       fields[24] AS age_category,
       fields[25] AS alcohol_drinkers,
       fields[26] AS covid_pos,
       fields[27] AS last_checkup_time,
       fields[28] AS chest_scan,
       fields[29] AS hiv_testing,
       fields[30] AS high_risk_last_year,
       doubles[31] AS physical_health_days,
       doubles[32] AS mental_health_days,
       ints[33] AS sleep_hours,
       doubles[34] AS height_in_meters,
       doubles[35] AS bmi,
       fields[36] AS state_name,
       doubles[37] AS weight_in_kilograms,
       fields[38] AS removed_teeth,
       fields[39] AS flu_vax_last12,
       fields[40] AS pneumo_vax_ever,
       fields[41] AS tetanus_last10_tdap
FROM $csv_cells
WHERE NOT is_blank
