-- Distinct members listed yesterday per paid package, by exact package name.
with p as (select max("date") - 1 as y from member_snapshot),
names("Metrics", product_name) as (values
  ('B21_Mo1', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Tháng)'),
  ('B22_Mo3', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 3 Tháng)'),
  ('B23_Mo6', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 6 Tháng)'),
  ('B24_Y1', 'Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Năm)'))
select n."Metrics", cast(count(distinct s.customer_id) as double) as num
from member_snapshot s join names n on s.product_name = n.product_name, p
where s."date" = p.y and s.type is not null and s.type <> 'deactive'
group by n."Metrics"
