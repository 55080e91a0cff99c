-- The wording of each rule in the report.
SELECT *
FROM (
    VALUES
        (1, 'Совершение операции при просроченном или заблокированном паспорте'),
        (2, 'Совершение операции при недействующем договоре'),
        (3, 'Совершение операций в разных городах в течение одного часа'),
        (4, 'Попытка подбора суммы')
) AS labels (rule_no, event_type)
