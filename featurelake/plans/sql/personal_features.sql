SELECT LoanId, DATE '2021-12-31' AS run_date,
  coalesce(Gender, 0) AS Gender, coalesce(LanguageCode, 0) AS LanguageCode,
  coalesce(Education, -1) AS Education, coalesce(MaritalStatus, -1) AS MaritalStatus,
  coalesce(EmploymentStatus, -1) AS EmploymentStatus, coalesce(OccupationArea, -1) AS OccupationArea,
  coalesce(HomeOwnershipType, -1) AS HomeOwnershipType,
  CASE WHEN Age IS NULL THEN 'X' ELSE CAST(least(floor(Age / 5), 15) * 5 AS INT)::VARCHAR || '-' || CAST(least(floor(Age / 5), 15) * 5 + 5 AS INT)::VARCHAR END AS AgeGroup,
  coalesce(Country, 'X') AS Country, coalesce(NrOfDependants, '-1') AS NrOfDependants,
  coalesce(EmploymentDurationCurrentEmployer, 'X') AS EmploymentDurationCurrentEmployer,
  coalesce(WorkExperience, 'X') AS WorkExperience
FROM labelled
