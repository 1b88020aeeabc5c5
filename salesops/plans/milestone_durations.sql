SELECT id,
       CAST(date_diff('day', CAST(created_date AS DATE), CAST(criminal_bgc_passed_date_time_c AS DATE)) AS BIGINT) AS Day_between_Created_BGC_Pass,
       CAST(date_diff('day', CAST(created_date AS DATE), orientation_date_c) AS BIGINT) AS Day_between_Created_Ori,
       CAST(date_diff('day', CAST(created_date AS DATE), first_delivery_date_c) AS BIGINT) AS Day_between_Created_Fd,
       CAST(date_diff('day', orientation_date_c, activation_date_c) AS BIGINT) AS Day_between_Ori_Activation
FROM leads
