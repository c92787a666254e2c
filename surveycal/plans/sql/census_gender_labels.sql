-- Census gender label of each binary gender label.
WITH /*current*/
SELECT studyid, binary_response_combined_description, CASE binary_response_combined_description WHEN 'Man/Boy' THEN 'Men+' WHEN 'Woman/Girl' THEN 'Women+' ELSE binary_response_combined_description END AS gender FROM gbinary
